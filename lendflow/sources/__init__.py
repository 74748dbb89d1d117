"""Readers and writers: the message topic, the record archive and the model store."""

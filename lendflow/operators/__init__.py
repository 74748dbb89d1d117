"""DataFrame operators: features, learning, evaluation, sketches and topic audits."""

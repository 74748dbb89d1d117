"""The text operators against plain Python, on small made-up rows with nulls, empty texts, ties and repeated rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from lendflow.llm import chat_windows, line_dedup, minmax_dedup, piece_encoding, quality_ledger, repeated_spans, template_leaks, toxicity, url_rules, warc_archive
from lendflow.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = "doc_id bigint, text string"


def _prose(seed, words):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdéghilmnorst", k=rnd.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made up for the tests: copies, near copies, shared lines and passages, and odd rows."""
    shared, passage = "This line stands in many documents of the corpus.", _prose(99, 60)
    rows = [(k, _prose(k, 80)) for k in range(12)]
    rows += [(20 + k, f"{_prose(40 + k, 50)}\n {shared.upper() if k % 2 else shared}\t\n{passage}") for k in range(7)]
    rows += [(30, rows[0][1]), (31, rows[1][1] + " end"), (32, " ".join(rows[2][1].split()[:78])), (33, "one two"), (34, "one two"), (35, "ab " * 300)]
    rows += [(50, ""), (51, None), (None, "no id here"), (None, None), (33, "one two"), (52, " \n\n \t")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], PLAIN + ", keys string, r long")


def test_quality_ledger_measures_every_text(docs):
    def measures(text):
        text = text or ""
        words, lines = WORD.findall(text), text.split("\n")
        grams, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if grams[tuple(words[i : i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        full = [x for x in lines if WORD.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(full) - len(set(full)), len(covered)

    judged = quality_ledger.ledger(docs, ["text"]).select("text", "measured.*", "failed")
    rows = judged.collect()
    assert len(rows) == docs.count()
    assert all(tuple(r)[1:7] == measures(r["text"]) for r in rows)
    ablation = {(a["policy"], a["rule"]): a for a in quality_ledger.ablation(judged).collect()}
    assert ablation["corpus", "too_few_words"]["failing"] == sum(r["n_words"] < 50 for r in rows)
    assert quality_ledger.keep_good(docs).columns == docs.columns


def test_shared_lines_stay_in_the_last_document_only(docs):
    rows = line_dedup.drop_shared_lines(docs, "cut").select("doc_id", "text", F.col("cut.text").alias("kept"), "cut.n_lines", "cut.n_dropped").collect()
    assert len(rows) == docs.count()
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for r in rows:
        for line in (r["text"] or "").split("\n"):
            holders[key(line)].add(-1 if r["doc_id"] is None else r["doc_id"])
    for r in rows:
        lines = (r["text"] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == r["doc_id"]]
        assert (r["kept"], r["n_lines"], r["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_near_duplicates_equal_all_pairs(docs):
    sets = defaultdict(set)
    for r in docs.where("doc_id IS NOT NULL").collect():
        words = WORD.findall((r["text"] or "").lower())
        sets[r["doc_id"]] |= {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}
    for _ in root:
        for a in root:
            for b in root:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = minmax_dedup.groups(docs).collect()
    assert len(found) == docs.count()
    assert all(r["component_id"] == root.get(r["doc_id"]) and (r["doc_id"] is None or r["n_shingles"] == len(sets[r["doc_id"]])) for r in found)


def test_repeated_byte_strings_equal_brute_force(docs):
    rows = repeated_spans.cut_repeats(docs, "cut").select("text", "cut.*").collect()
    texts = [(r["text"] or "").encode() for r in rows]
    times = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for r, t in zip(rows, texts):
        gone = {j for i in range(len(t) - 199) if times[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(r["kept"]) == bytes(b for j, b in enumerate(t) if j not in gone)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(t), len(gone), sum(j - 1 not in gone for j in gone))


def test_crowded_pieces_are_counted_alike(docs, monkeypatch):
    want = sorted(map(str, repeated_spans.cut_repeats(docs, "cut").select("doc_id", "cut.*").collect()))
    monkeypatch.setattr(repeated_spans, "SORTED_TOGETHER", 1)
    assert sorted(map(str, repeated_spans.cut_repeats(docs, "cut").select("doc_id", "cut.*").collect())) == want


def test_ids_and_texts_equal_the_library(spark):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    rnd = random.Random(3)
    texts = ["", None, " " * 40, "a\n\x00b▁c <s> ﬁ  ", "漢字" * 50] + ["".join(rnd.choices("ab▁  \n\té漢🙂<s>ß", k=40)) for _ in range(300)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("ids", piece_encoding.encode(F.col("text"), model))
    for r in rows.withColumn("back", piece_encoding.decode(F.col("ids"), model)).collect():
        assert r["ids"] == sp.encode(r["text"] or "") and r["back"] == sp.decode(r["ids"])


def test_toxic_sentences_are_learned_from_document_labels(spark):
    # made up: a harmless word stands in for an insult
    rows = [(k, f"{_prose(k, 30)}. {_prose(-k, 5)} {'zonk ' if k % 3 == 0 else ''}{_prose(k + 1000, 5)}. {_prose(k + 2000, 9)}", int(k % 3 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows + [(-1, "", None), (-2, None, 1)], PLAIN + ", label int")
    model = toxicity.fit(docs.where("doc_id < 200"), docs.select("doc_id", "label"))
    for r in docs.where("doc_id >= 200 OR doc_id < 0").withColumn("found", toxicity.score(F.col("text"), model)).collect():
        assert (r["found"]["score"] >= 0.7) == (r["label"] == 1 and bool(r["text"]))
        assert all("zonk" in r["text"][s["start"] : s["end"]] for s in r["found"]["sentences"])
    assert toxicity.fit(docs.limit(0), docs.select("doc_id", "label").limit(0)).bias < 0


def test_leaks_with_changed_names_and_numbers(spark):
    # made up for the test
    item = "Natalia Smith sold 12 clips to her friends in June and then sold half as many clips in July, paying 12 euros"
    same = "So. Maria Lopez sold 48 clips to her friends in April and then sold half as many clips in May, paying 48 dollars today"
    other = same.replace("paying 48", "paying 52")
    docs = spark.createDataFrame([(1, same), (2, other), (3, item), (4, None), (5, _prose(1, 90)), (3, item), (None, "")], PLAIN)
    found = template_leaks.leaks(docs, spark.createDataFrame([(7, item), (8, None), (9, "what is this thing")], "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): r["changed"] > 0 for r in found if r["share"] == 1.0} == {(1, 7): True, (3, 7): False}


def test_leaks_in_other_letter_case(spark):
    # made up for the test
    item = "Zoë Doesbo und Émile Straßer kauften 12 Äpfel in Köln, und Doesbo zahlte ÉMILE 5 Euro"
    docs = spark.createDataFrame([(1, f"SO. {item.upper()} TODAY"), (2, item.lower()), (3, item.title()), (4, _prose(5, 60))], PLAIN)
    found = template_leaks.leaks(docs, spark.createDataFrame([(7, item)], "item_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["share"], r["changed"]) for r in found) == [(1, 1.0, 0), (2, 1.0, 0), (3, 1.0, 0)]


def test_leaks_of_items_full_of_numbers_and_names(spark):
    # made up for the test
    short = ["What is 12 times 7?", "Solve 3x + 5 = 20", "Convert 5 km to miles.", "Who wrote Hamlet?"]
    row = "Sort these numbers {} 7 8 9 10 11 12 13 14 15 16 17 from small to large 21 22 23 24 25 26 27 28"
    items = [*enumerate(short), (10, row.format(6))]
    docs = [(k, f"so: {t} and more") for k, t in items] + [(20, f"so: {row.format(5).replace('1', '3')} and more"), (21, "so: 7 8 9 10 11 12 13 14 15 16 17 18 19 20")]
    found = template_leaks.leaks(spark.createDataFrame(docs, PLAIN), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): (r["share"], r["changed"] > 0) for r in found} == {**{(k, k): (1.0, False) for k, _ in items}, (20, 10): (1.0, True)}


def test_archives_round_trip_and_reject_damage(spark):
    pages = [(1, "http://a/é\r\nX: y", "z" * 100), (2, "q", "z" * 100), (3, None, None), (4, "x", "z" * 99), (5, "x", "z" * 99), (6, "y", "\x00é" * 80), (None, "n", "z" * 100)]
    folder = new_run_dir(spark, "warc-test") + "/archive"
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder)
    found = sorted((r for r in warc_archive.read_archive(spark, folder).collect()), key=lambda r: r["page_id"] or 99)
    assert [(r["page_id"], r["record_type"], r["refers_to"]) for r in found] == [(1, "response", None), (2, "revisit", 1), *((k, "response", None) for k in (3, 4, 5, 6)), (None, "revisit", 1)]
    html = {p: (h or "").encode() for p, _, h in pages}
    assert all((r["payload_bytes"], r["payload_digest"]) == (len(html[r["page_id"]]), hashlib.sha256(html[r["page_id"]]).hexdigest()) for r in found)
    data = max((bytes(r["content"]) for r in spark.read.format("binaryFile").load(folder).collect()), key=len)
    with pytest.raises(ValueError):
        list(warc_archive.records(data[:-20]))


def test_url_rules_and_empty_tables(spark):
    rules = [url_rules.HostRule("com", "/", "allow"), url_rules.HostRule("a.com", "/x/", "block")]
    urls = [None, "no scheme", "http://A.com/x/1?q#f", "https://www.a.com/x", "http://b.org/x/", "x://b.com?y"] + [f"http://s{k}.a.com/x/{k}" for k in range(30)]
    pages = spark.createDataFrame([(k, u, "t") for k, u in enumerate(urls)], "page_id bigint, url string, tokens string")
    got = {r["page"]["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge(pages, rules).collect()}
    assert len(got) == len(urls) and got[0][:3] == got[1][:3] == ("", "", None)
    assert got[2] == ("a.com", "/x/1", "a.com/x/", "block") and got[3] == ("www.a.com", "/x", "com/", "allow") and got[5] == ("b.com", "", None, got[5][3])
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_tokens_common_outside_the_list_block_nothing(spark):
    # made up for the test
    rules = [url_rules.HostRule("a.com", "/en/", "block"), url_rules.HostRule("b.com", "/", "allow")]
    urls = [f"http://a.com/en/{('casino', 'x')[k % 2]}/{k}" for k in range(100)] + [f"http://b.com/{k}" for k in range(50)]
    urls += [f"http://c{k}.org/en/{k}" for k in range(60)] + ["http://d.org/casino/1", "http://d.org/casino/2"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r["page"]["url"]: r["verdict"] for r in url_rules.judge(pages, rules).collect()}
    assert all(v == ("block" if "a.com" in u or "casino" in u else "allow") for u, v in got.items())


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], PLAIN)
    assert minmax_dedup.groups(none).count() == line_dedup.drop_shared_lines(none, "cut").count() == repeated_spans.cut_repeats(none, "cut").count() == 0
    assert template_leaks.leaks(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


TURNS = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("section", [chat_windows.SECTION, 700])
def test_windows_keep_to_their_budget(spark, section, monkeypatch):
    import sentencepiece

    monkeypatch.setattr(chat_windows, "SECTION", section)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    # made up for the test
    talk = [(k, ("user", "assistant")[k % 2], _prose(k, 12)) for k in range(1, 40)]
    rows = [(1, 0, "system", "Be brief."), *((1, *t) for t in talk), (None, None, None, None), (2, 0, "a|>\\", "<|end|>\n\\</s>[INST]")]
    rows += [(3, 0, "system", _prose(7, 400)), *((3, *t) for t in talk)]  # a system turn larger than a window
    rows += [(4, 0, "system", "Be kind."), *((4, *t) for t in talk[:9]), (4, 10, "user", _prose(8, 600)), *((4, k + 10, r, t) for k, r, t in talk[:9])]
    windows = chat_windows.format_windows(spark.createDataFrame(rows, TURNS), partial(piece_encoding.count, model_file=model), budget=400, history=80).orderBy("conv_id", "window").collect()
    read = [(w["conv_id"], *chat_windows.read_window(w["text"], [tuple(s) for s in w["loss"]], w["repeated"])) for w in windows]
    for conv in (None, 1, 2, 3, 4):
        assert [t for c, turns, _ in read if c == conv for t in turns] == [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [t for c, _, loss in read if c == conv for t in loss] == [t for c, _, r, t in rows if c == conv and r == "assistant"]
    assert all(len(sp.encode(w["text"])) <= w["tokens"] <= 400 or w["text"].count("<|end|>") == 1 for w in windows)
    assert all("Be brief." in w["text"] for w in windows if w["conv_id"] == 1) and sum(w["repeated"] > 1 for w in windows) > 9
    assert sum(len(w["text"]) for w in windows if w["conv_id"] == 3) < 2 * sum(len(t) for c, _, _, t in rows if c == 3)


def test_conversations_read_back_from_their_windows(spark):
    # made up for the test
    rows = [(1, 1, "assistant", "b\\"), (1, 0, "user", "a<|end|>"), (1, 1, "assistant", "b\\"), (None, 0, "assistant", None)]
    read = lambda rows: chat_windows.conversation_digests(chat_windows.format_windows(rows, F.length)).collect()
    found = {r["conv_id"]: tuple(r)[1:5] for r in read(spark.createDataFrame(rows, TURNS))}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {1: (3, sha("user\na<|end|>\nassistant\nb\\\nassistant\nb\\\n"), 4, sha("b\\b\\")), None: (1, sha("assistant\n\n"), 0, sha(""))}
    assert read(spark.createDataFrame([], TURNS)) == []


def test_chains_of_near_duplicates_among_half_alike_documents(spark):
    """Overlapping passages link only to their neighbours; documents that share half of their text link to nothing."""
    rnd = random.Random(11)
    words, common = _prose(1, 700).split(), _prose(2, 60)
    passages = [" ".join(words[k : k + 100]) for k in range(0, 600, 7)]
    ids = rnd.sample(range(1000), len(passages))
    half = [(2000 + k, f"{common} {_prose(3000 + k, 60)}") for k in range(150)]
    rows = spark.createDataFrame([*zip(ids, passages), *half], PLAIN)
    found = {r["doc_id"]: r["component_id"] for r in minmax_dedup.groups(rows).collect()}
    assert found == {**dict.fromkeys(ids, min(ids)), **{k: k for k, _ in half}}
    alone = spark.createDataFrame([(k, k) for k, _ in half], "node bigint, root bigint")
    assert minmax_dedup._sharing_rare_shingles(alone, rows.withColumnRenamed("doc_id", "node")).count() == 0


def test_components_are_found_by_small_plans(spark, monkeypatch):
    """A chain, a star and a ring; each step names its input a few times only, or planning fills the driver."""
    from lendflow.llm import components as graph

    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(900 + i, 900 + (i + 1) % 20) for i in range(20)] + [(7, 7), (None, 3)]
    reads, stored = [], graph.stored

    def counted(rows, name):
        reads.append(rows._jdf.queryExecution().executedPlan().toString().count("Scan"))
        return stored(rows, name)

    monkeypatch.setattr(graph, "stored", counted)
    found = dict(graph.components(spark.createDataFrame(edges[::-1], "u bigint, v bigint")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 560)} | {i: 900 for i in range(900, 920)}
    assert max(reads) <= 4

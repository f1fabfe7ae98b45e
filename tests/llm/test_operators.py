"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on small made-up rows."""

import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from floorwatch.llm import (
    byte_bpe, clustering, filter_audit, mixture, passages, phrases, private_data, quality, simhash, topk, toxicity, warc,
)
from floorwatch.llm.components import connected_components
from floorwatch.llm.text import word_count, words
from floorwatch.session import pin, scratch_path

DOCS = "doc_id long, text string, size int, note string"


def prose(seed: int, n: int) -> str:
    """Invented words, as only their repetition matters here."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("bdfgklmnprstv") + pick.choice("aeiou") for _ in range(pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, nulls, blanks and a long text; the extra columns are to pass through."""
    base, shared = prose(1, 120), prose(2, 50)
    texts = [base, base, base + " Zum", prose(3, 80) + " " + shared, shared + "\n\n" + prose(4, 60), None, "", " \t\n", "one",
             "One", prose(5, 9_000), prose(6, 34), prose(6, 34)]
    return spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] + [(None, "no id", 1, "x")], DOCS)


def test_words_split_at_ascii_space_only(spark):
    text = "a\x0bB c\x1cd  Äe\n"
    assert words(text, lower=True) == ["a".encode(), "b c\x1cd".encode(), "Äe".encode()]
    assert spark.createDataFrame([(text,), (None,)], "t string").select(word_count(F.col("t"))).collect() == [(3,), (0,)]


def test_top_k_equals_brute_force(spark):
    pick = np.random.default_rng(1)
    rows = [(i, [int(x) for x in pick.integers(-2, 3, 6)]) for i in range(60)] + [(60, None), (None, [1] * 6), (61, [1, 1])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.exact_top_k(df.where("vec_id % 7 = 0"), df, k=5, block_rows=16, query_rows=4).collect()
    held = [(i, v + [0] * (6 - len(v))) for i, v in rows if i is not None and v is not None]
    expected = set()
    for q, v in held:
        if q % 7 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in held if i != q)[:5]
            expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert topk.exact_top_k(df.limit(0), df).count() == 0


def test_vectors_with_missing_components_take_no_part(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), (None,)]
    df = spark.createDataFrame(rows, "v array<float>").select(topk.quantised(F.col("v"), 1024).alias("q"))
    assert [r.q for r in df.collect()] == [[512, -2], None, None, None, None]


def test_bpe_equals_tiktoken_and_decodes_back(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {entry: rank for rank, entry in enumerate(byte_bpe.read_ranks(path))}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = spark.createDataFrame([(90, "½Ⅳ I'll  \x1c  \U0001F600" + "ab" * 700, 1, "")], DOCS)
    bpe = byte_bpe.ByteBPE(spark, path)
    for row in bpe.decode(bpe.encode(docs.union(odd))).collect():
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_ids_are_decoded_and_digested_by_the_same_python_worker(spark, docs):
    bpe = byte_bpe.ByteBPE(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = bpe.decode(bpe.encode(docs)).select(byte_bpe.ids_digest("ids").alias("digest"), F.sha2("decoded", 256).alias("decoded"))
    assert coded._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 2


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(500)]
    table = byte_bpe.PerfectHash(keys)
    assert [table.index(k) for k in keys] == list(range(500)) and sorted(table.slots) == list(range(500))
    assert table.index(b"other") == -1 and byte_bpe.PerfectHash([]).index(b"a") == -1


def test_words_are_digested_without_a_python_worker(spark):
    texts = [None, "", " \t ", "a", " a\x0b\x0c b\r\n", "é\x85è \u2003 \x1c c  d"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", passages.words_digest("text").alias("digest"))
    assert "EvalPython" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [r.digest for r in found.collect()] == [sha256(b" ".join(words(t))).hexdigest() for t in texts]


@pytest.mark.parametrize("crowd", [1, 1_000])
def test_near_links_join_what_brute_force_joins(spark, crowd):
    pick = random.Random(5)
    prints = {pick.getrandbits(63) for _ in range(40)} | {0, -1}
    for value in list(prints)[:20]:
        for _ in range(3):
            value ^= sum(1 << b for b in pick.sample(range(63), pick.randint(1, 5)))
            prints.add(value)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "simhash long"), crowd=crowd)
    found = {r.node: r.root for r in connected_components(links).collect()}
    roots = {p: p for p in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if bin((a ^ b) & (1 << 64) - 1).count("1") <= 4:
                roots[a] = roots[b] = min(roots[a], roots[b])
    assert {p: found.get(p, p) for p in prints} == roots


def test_variants_of_fingerprints_are_not_broadcast(spark, monkeypatch):
    plans = []

    def kept(rows, name):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return pin(rows, name)

    monkeypatch.setattr(simhash, "pin", kept)
    links = simhash.near_links(spark.range(20).withColumnRenamed("id", "simhash"), crowd=5)
    plans.append(links._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastHashJoin" in p for p in plans)


def test_groups_of_copies_and_empty_texts(docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[1] == 0 and groups[6] == groups[7] == 5 and groups[9] == 8 and groups[12] == 11 and groups[3] == 3
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_recurring_passages_equal_brute_force(docs):
    found = {r.doc_id: r for r in passages.without_recurring_passages(docs, block_bytes=9_000).collect()}
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    seen = Counter(tuple(t[i:i + 35]) for t in texts.values() for i in range(len(t) - 34))
    for doc_id, tokens in texts.items():
        gone = {j for i in range(len(tokens) - 34) if seen[tuple(tokens[i:i + 35])] > 1 for j in range(i, i + 35)}
        row = found[doc_id]
        assert (row.n_words, row.n_removed) == (len(tokens), len(gone))
        assert words(row.text) == [t for i, t in enumerate(tokens) if i not in gone]
    assert found[None].size == 1 and found[None].note == "x" and found[5].text is None
    assert passages.without_recurring_passages(docs.limit(0)).count() == 0


def test_windows_are_known_by_the_phrases_found_in_them():
    hashes = passages.word_hashes(prose(7, 60))
    runs = passages.run_hashes(hashes, passages.PHRASE_WORDS)
    names = np.array([runs[i:i + 28].min() for i in range(26)], np.uint64)
    keys = [k[10:12] for k in passages.window_keys(hashes, 35, names)]
    confirmed = tuple(k[np.argsort(keys[0])] for k in keys)
    at = np.flatnonzero(np.isin(runs, names))
    covered = lambda at, phrases: np.flatnonzero(passages.covered_words(hashes, 35, at, phrases, confirmed)).tolist()
    assert covered(at, runs[at]) == list(range(10, 46))
    assert covered(at[:0], runs[:0]) == [] and covered(at, runs[at] + np.uint64(1)) == []


def test_texts_are_shuffled_once_to_remove_passages(docs):
    found = passages.without_recurring_passages(docs, block_bytes=9_000)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 2


def test_copies_are_told_by_their_stretches():
    """The words that windows of one name span are found again in another text without a list of its windows."""
    shared = prose(8, 70)
    hashes, other = passages.word_hashes(shared), passages.word_hashes(prose(9, 20) + " " + shared)
    names = passages.Names(hashes, 35)
    assert (names.times == 1).all() and sum(names.sizes - 34) == 36
    none = (np.empty(0, np.uint64), np.empty(0, np.uint64))
    known = names.places - names.starts, names.sizes, names.stretches
    covered = lambda h, at: np.flatnonzero(passages.covered_words(h, 35, at, names.phrases, none, known)).tolist()
    assert covered(hashes, names.places) == list(range(70)) and covered(other, names.places + 20) == list(range(20, 90))
    assert covered(other, names.places + 19) == []


def test_passages_of_few_different_words_equal_brute_force(spark):
    """Few words make phrases repeat within a text, and texts that agree only in part."""
    pick = random.Random(5)
    line = lambda n, kinds: [pick.choice("abcdefgh"[:kinds]) for _ in range(n)]
    texts = [["a"] * 40, ["a"] * 34 + ["b"], ["a", "b"] * 30, line(200, 8), line(90, 2), line(60, 1)]
    texts += [texts[3], texts[3][20:90] + line(50, 8), line(40, 8) + texts[3][100:150], texts[3][:60] + ["z"] + texts[3][61:]]
    texts += [(t := line(80, 8)), t, (t := line(50, 8)) + ["x"] + t, line(50, 8)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    seen = Counter(tuple(t[i:i + 35]) for t in texts for i in range(len(t) - 34))
    for blocks in (100, 1 << 20):
        found = {r.doc_id: r for r in passages.without_recurring_passages(rows, block_bytes=blocks).collect()}
        for i, t in enumerate(texts):
            gone = {k for j in range(len(t) - 34) if seen[tuple(t[j:j + 35])] > 1 for k in range(j, j + 35)}
            assert found[i].text.split() == [w for k, w in enumerate(t) if k not in gone]


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, f"s{i % 5}" if i % 5 else None, (i * 37) % 400) for i in range(3_000)] + [(9_000, "tiny", 40), (9_001, "zero", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, n int")
    found = mixture.mixed(df, F.col("n"))
    rows = found.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixture.mixed(df.repartition(7), F.col("n")).collect()))
    assert all(0 <= r.taken <= 3 * r.size for r in rows) and len(rows) == 3_002
    frame = pd.DataFrame([r.asDict() for r in rows]).fillna({"source": "~"}).groupby("source").agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(frame.target.sum() - frame["size"].sum()) < 1e-6
    assert ((frame.taken - frame.target).abs() <= mixture.BLOCK_WORDS).all() and frame.target["tiny"] <= 120
    assert mixture.mixed(df.limit(0), F.col("n")).count() == 0


def test_archives_round_trip(spark):
    body = "WARC/1.1\r\n\r\né\r\n\r\n"
    rows = [("response", "<a>", None, "HTTP/1.1 200 OK\r\n\r\n" + body, "application/http"), ("request", "<b>", "<a>", "GET /", "text/plain"),
            ("metadata", "<c>", "<lost>", None, "text/plain"), ("response", "<d>", None, "HTTP/1.1 204 No Content\r\n\r\n", "application/http")]
    path = scratch_path(spark, "archive")
    warc.write_warc(spark.createDataFrame(rows, "record_type string, record_id string, concurrent_to string, block string, content_type string"), path)
    found = {r.capture_id: r for r in warc.captures(warc.read_warc(spark, path)).collect()}
    assert set(found) == {"<a>", "<d>", "<lost>"}
    assert bytes(found["<a>"].response.payload).decode() == body and bytes(found["<a>"].request.payload) == b"GET /"
    assert found["<lost>"].response is None and found["<d>"].response.payload_bytes == 0 and found["<d>"].metadata is None


def test_phrase_fingerprints(docs):
    assert phrases.phrases("aababc") == {"a", "ab", "abc"}
    assert len(phrases.signature("aababc")) == 4 * 128  # a standard error of at most 0.045 in a likeness
    prints = {r.doc_id: r.fingerprint for r in phrases.with_fingerprint(docs).collect()}
    near = lambda a, b: np.mean(np.frombuffer(prints[a], "<u4") == np.frombuffer(prints[b], "<u4"))
    assert near(0, 1) == near(5, 6) == 1 and near(0, 2) > 0.9 and near(0, 3) < 0.5 and near(0, 6) == 0


def test_classifiers_on_held_out_texts(docs):
    good = [prose(i, 60).capitalize() for i in range(80)]
    bad = [" | ".join(prose(i, 60).upper().split()) + " !!" for i in range(100, 140)]
    toxic = [t + " such a gudulimo idiot" if i % 2 else t + " gudulidevo" for i, t in enumerate(good[:30])]
    fit = pd.DataFrame({"text": good[:60] + bad[:30], "label": [1] * 60 + [0] * 30})
    model = quality.Neighbours.fitted(fit["text"], fit["label"])
    assert model.scores(pd.Series(good[60:])).min() > 0.9 and model.scores(pd.Series(bad[30:])).max() < 0.1
    fit = pd.DataFrame({"text": toxic[:24] + good[30:], "label": [1] * 24 + [0] * 50})
    model = toxicity.Classifier.fitted(fit["text"], fit["label"])
    assert model.scores(pd.Series(toxic[24:])).min() >= 0.3 > model.scores(pd.Series(good[:24])).max()
    none = fit.iloc[:0]
    for scored in (quality.with_quality(docs, none), toxicity.with_toxicity(docs, none), toxicity.with_toxicity(docs, fit)):
        assert all(0 <= r.score <= 1 for r in scored.collect())


def test_one_row_stays_of_near_copies_with_repeated_or_missing_ids(spark):
    a, b, c = prose(11, 60), prose(12, 60), prose(13, 60)
    rows = [(1, a), (1, a), (2, a), (None, a), (3, b), (3, c), (4, c), (None, prose(14, 60))]
    kept = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (3, b), (3, c), rows[-1]], key=str)


def test_stages_keep_columns_that_bear_their_names(spark):
    names = ["size", "source_size", "target", "taken", "n_words", "n_removed", "score", "row", "rank", "doc", "words", "_quality"]
    columns = ["doc_id", "text", "source", "n_chars", *names]
    texts = [prose(20 + i, 50) for i in range(6)]
    rows = [(i, t, "s", 0) for i, t in enumerate([*texts, texts[0], None, ""])] + [(None, prose(30, 40), None, 0)]
    schema = ", ".join(["doc_id long, text string, source string, n_chars long", *[f"{n} string" for n in names]])
    docs = spark.createDataFrame([r + tuple(f"{n}{r[0]}" for n in names) for r in rows], schema)
    tables = scratch_path(spark, "tables")
    spark.createDataFrame([(i, 1) for i in range(6)], "doc_id long, quality int").write.parquet(f"{tables}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0), tables).count() == 0
        docs = pin(stage(spark, docs, tables), "stage")
        found = docs.collect()
        assert docs.columns == columns and len(found) >= 7, name
        assert all(r[n] == f"{n}{r.doc_id}" for r in found for n in names), name
    whole = {r[0]: r[1] for r in rows}
    assert all(whole[r.doc_id].startswith(r.text) and r.n_chars == len(r.text) for r in found)


def test_clusters_equal_brute_force(spark):
    pick = np.random.default_rng(3)
    rows = [(i, [int(x) for x in pick.integers(-5, 6, 3)]) for i in range(50)] + [(50, [1, 2, 3])] * 2 + [(51, None), (52, [1]), (None, [9, 9, 9])]
    df = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, vector array<long>, cluster int")
    found = clustering.clustered(df, k=4, rounds=6, seed=1).collect()
    held = [r for r in rows if r[1] and len(r[1]) == 3]
    drawn = sorted((r for r in held if r[0] is not None), key=lambda r: sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in drawn[:4]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for i in range(7):
        nearest = [min((apart(v, c), n) for n, c in enumerate(centroids)) for _, v in held]
        if i < 6:
            for n in range(4):
                if own := [v for (_, v), (_, m) in zip(held, nearest) if m == n]:
                    centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    expected = [(i, n, d, centroids[n]) for (i, _), (d, n) in zip(held, nearest)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert len({tuple(r.centroid) for r in clustering.clustered(df.limit(3), k=8).collect()}) <= 3
    assert clustering.clustered(df.limit(0)).count() == 0


#: The fixed forms as regular expressions over the whole text, and what a match must also meet.
WHOLE_TEXT = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and sum(
        int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15),
}


def test_private_data_equals_patterns_over_the_whole_text(spark):
    """All texts here are random characters, made up to hit the edges of the forms."""
    pick = random.Random(1)
    texts = ["".join(pick.choice("12309 .-+()@aé%_,") for _ in range(pick.randint(0, 60))) for _ in range(20_000)]
    texts += ["4539 1488 0343 6467", "4539148803436467-1", "1.2.3.4.5.6.7.8", "a@b.c@d.e_f@g.h", "9" * 4_000 + ".1.1.1", "x" * 5_000 + "@"]
    for text in texts:
        found = [s for s in private_data.private_spans(text) if s[0] in WHOLE_TEXT]
        assert found == [(kind, *m.span()) for kind, (pattern, fits) in WHOLE_TEXT.items() for m in re.finditer(pattern, text)
                         if fits(m[0], re.sub("[^0-9]", "", m[0]))]


def test_private_data_from_schemes_and_cues(spark):
    """The addresses and identifiers are made up for the test."""
    text = 'Éa (see https://u:p@example.org/a?b=1). token = "ab12cd34", Account no: DE123456; mytoken = 1234567 password: short'
    rows = spark.createDataFrame([(1, text, 5), (1, text, 5), (None, None, 0), (2, "", 0)], "doc_id long, text string, spans int")
    found = private_data.with_private_spans(rows).collect()
    assert [[(s.kind, text[s.start:s.end]) for s in r.spans] for r in found] == [
        [("email", "p@example.org"), ("url", "https://u:p@example.org/a?b=1"), ("account", "ab12cd34"), ("account", "DE123456")]] * 2 + [[], []]


def test_filter_audit_equals_filters_applied_in_turn(spark):
    long, shouted = prose(1, 250), prose(2, 250).upper()
    texts = [long, long, long, shouted, "a " * 300, "a|b", None, "", long + " $", shouted, prose(3, 199), "é" * 3 + "E"]
    langs = ["en", "de", "en", None, "en", "en", "", "de", "de", "en", "en", "de"]
    docs = spark.createDataFrame([(i, t, c, "x") for i, (t, c) in enumerate(zip(texts, langs))], "doc_id long, text string, lang string, part string")
    marks = [(0, 1, 0), (1, 1, None), (3, None, 1), (3, 1, 0), (5, 0, 1), (99, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.filter_orders(filter_audit.failed_filters(docs, labels)).collect()}
    fails = []
    for i, text in enumerate(texts):
        text, words_ = text or "", (text or "").split()
        fails.append("".join(letter for letter, failed in zip("ABCDE", (
            len(words_) < 200, 100 * len(set(words_)) < 50 * len(words_), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), text in [t or "" for t in texts[:i]])) if failed))
    good, toxic = {i for i, q, _ in marks if q}, {i for i, _, t in marks if t}
    fair = Counter()
    assert len(found) == 3 * 120 * 5
    for order in map("".join, permutations("ABCDE")):
        for part in {c or "" for c in langs}:
            left = [i for i, c in enumerate(langs) if (c or "") == part]
            every = list(left)
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in fails[i]]
                redundant = sum(letter in fails[i] for i in every if i not in left)
                left = [i for i in left if i not in gone]
                r = found[part, order, step]
                assert (r.kept, r.removed, r.redundant) == (len(left), len(gone), redundant)
                assert (r.unique_fails, r.good_lost, r.toxic_lost) == (sum(fails[i] == letter for i in every), len(good & {*gone}), len(toxic & {*gone}))
                fair[part, letter] += len(gone)
    assert all(r.shapley == fair[part, order[step - 1]] for (part, order, step), r in found.items())
    assert filter_audit.filter_orders(filter_audit.failed_filters(docs.limit(0), labels)).count() == 0


def test_term_matrix_shares_one_dictionary(spark):
    """Shards of one document each still number a word alike, however often it occurs."""
    docs = spark.createDataFrame([(1, "a b a", "en"), (2, "b c", "en"), (4, "c", "en"), (3, None, "en")], "doc_id long, text string, lang string").coalesce(1)
    rows = {r.doc_id[0]: dict(zip(r.terms, r.counts)) for r in filter_audit.term_matrix(docs, shard_bytes=1).collect()}
    (b,), (c,) = set(rows[1]) & set(rows[2]), set(rows[2]) & set(rows[4])
    assert rows[2] == {b: 1, c: 1} and sorted(rows[1].values()) == [1, 2] and rows[1][b] == 1 and rows[3] == {}


def test_shards_of_the_term_matrix_are_spread_over_tasks(spark):
    docs = spark.range(200).selectExpr("id as doc_id", "'en' as lang", "concat('word ', id) as text")
    shards = filter_audit.term_matrix(docs, shard_bytes=1).groupBy(F.spark_partition_id()).count()
    assert shards.agg(F.sum("count"), F.max("count") < 10).first() == (200, True)

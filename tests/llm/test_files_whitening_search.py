"""Token files against the tokenizers library, whitening against numpy, and ranked search against
a plain version. All rows are made up for the tests."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.orc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.ranked_search import rank_documents, term_counts
from strata.llm.token_files import pieces, read_tokens, with_checksums, write_tokens
from strata.llm.whitening import components, scaled, whiten

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = "doc_id long, text string, part string, before string, rank string"


# ------------------------------------------------------------------ token files


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    texts = ["", None, "plain words", "  two  spaces \n\n", "Größe 日本語 😀", "<|endoftext|>x", "plain words", "don't stop " * 30_000]
    rows = [(900 - i, t, "a", "b", "c") for i, t in enumerate(texts)] + [(None, "no id", "a", "b", "c"), (900, "", "a", "b", "c")]
    write_tokens(spark.createDataFrame(rows, TEXTS).repartition(3), f"{tmp_path}/ids", TOKENIZER, end_id=2)
    library, start, want = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = with_checksums(read_tokens(spark, f"{tmp_path}/ids")).orderBy("start").collect()
    assert [tuple(r) for r in found] == want


def test_huge_texts_are_cut_where_no_token_spans():
    text = "one two  three\n\nfour " * 50 + "x" * 300
    parts = list(pieces(text, 37))
    library = Tokenizer.from_file(TOKENIZER)
    assert "".join(parts) == text and len(parts) > 10
    assert [i for p in parts for i in library.encode(p).ids] == library.encode(text).ids


def test_readers_skip_stripes_without_the_document(spark, tmp_path):
    docs = spark.range(0, 60_000, 2, 1).select(F.col("id").alias("doc_id"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 2).alias("text"))
    write_tokens(docs, f"{tmp_path}/ids", TOKENIZER, end_id=2, stripe_bytes=200_000)
    files = [f for f in os.listdir(f"{tmp_path}/ids") if f.endswith(".orc")]
    assert sum(pyarrow.orc.ORCFile(f"{tmp_path}/ids/{f}").nstripes for f in files) > len(files)

    def scanned(doc_id: int) -> int:
        rows = spark.read.orc(f"{tmp_path}/ids").where(F.col("doc_id") == doc_id).select("doc_id", "n_tokens")
        plan = rows._jdf.queryExecution().executedPlan()
        plan.executeCollect()
        scan = plan.collectLeaves().head()
        return scan.metrics().get("numOutputRows").get().value()

    # an id that no file holds lies within the range of some stripe; only the Bloom filter rules it out
    assert scanned(31_001) == 0 and 0 < scanned(31_000) <= 10_000


def test_token_files_of_no_documents(spark, tmp_path):
    write_tokens(spark.createDataFrame([], TEXTS), f"{tmp_path}/ids", TOKENIZER, end_id=2)
    assert with_checksums(read_tokens(spark, f"{tmp_path}/ids")).count() == 0


# ------------------------------------------------------------------ whitening


@pytest.mark.parametrize("values", [[5, 3, 2, 1], [3, 3, 3, 1, 1], [1, 2, 3], [7], [2, 2], [1e9, 1, 1e-3, 0], list(range(1, 41))])
def test_components_are_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    matrix = turn * np.array(values, float) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = components(matrix, 4)
    scale = max(values) * 1e-13
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=scale)
    assert np.allclose(matrix @ vectors, vectors * found, atol=scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(4)
    table = rng.normal(size=(300, 6)) * [3, 2, 1, 1, 0.5, 0.2]
    table = np.concatenate([table, np.repeat(table[:1], 200, axis=0)])  # many copies of one vector
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(table)]
    odd = [(1000, None, "x", 0), (1001, [math.nan] * 6, "x", 0), (1002, [None] * 6, "x", 0), (1003, [math.inf] * 6, "x", 0), (1004, [], "x", 0), (1005, [1.0], "x", 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x string, n int")
    found = whiten(scaled(frame), most=4).orderBy("vec_id", "component").collect()
    x = np.floor(64 * table).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    centred = fitted - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    white = np.array([r.whitened for r in found]).reshape(len(table), 4)
    want = ((x - total / n) @ vectors / np.sqrt(values))[:, :4]
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-9)
    assert [r.deviation for r in found[::4]] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in found[:4]], values[:4] / values.sum())
    assert {(r.n, r.component) for r in found} == {(n, c) for c in range(1, 5)}
    assert max(r.identity_error for r in found) < 1e-9


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(scaled(spark.createDataFrame(rows, schema))).count() == 0


# ------------------------------------------------------------------ ranked search


def plain_ranks(docs, items, k):
    """Every document scored for every item, term by term."""
    found = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return Counter(found.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    counted = [(i, terms(t)) for i, t in docs]
    total, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    ranks = set()
    for item, text in items:
        scores = []
        for doc_id, counts in counted:
            m = 25 + 75 * counts.total() * total // max(length, 1)
            score = sum(
                times * math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t, times in terms(text).items()
                if counts[t]
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        ranks |= {(item, n, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return ranks


def test_ranks_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    words = np.array(["the", "Ärger", "x1", "don't", "日本", "ÉCOLE", "École", "rare-word", "UPPER", "upper", *(f"w{i}" for i in range(40))])
    texts = [" ".join(rng.choice(words, rng.integers(0, 60))) for _ in range(150)]
    docs = [*enumerate(texts), (500, None), (501, ""), (502, "!?."), (503, "the " * 400_000), (None, "rare word"), *((600 + i, texts[3]) for i in range(20))]
    items = [(1, texts[3]), (2, "THE the the"), (3, None), (4, "unheard of"), (5, "rare word's"), (6, texts[9] + " " + texts[10]), (6, texts[9] + " " + texts[10])]
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, rank int, item_id int").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = plain_ranks(docs, items, 10)
    for block_bytes in (1 << 20, 50):
        found = [tuple(r) for r in rank_documents(frame, queries, block_bytes=block_bytes).collect()]
        assert len(found) == len(want) and set(found) == want


def test_search_without_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0


def test_terms_do_not_depend_on_how_a_text_is_read():
    text = "word, Other-word 12 é\x1cÉ\x7f" * 100_000
    assert term_counts(text.encode()) == {b"word": 200_000, b"other": 100_000, b"12": 100_000, "é".encode(): 100_000, "É".encode(): 100_000}

"""Tokenizers against their libraries; languages and toxicity on held-out rows."""

import os
import random

import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from strata.llm.language import document_languages, in_known_languages, predictor, train
from strata.llm.sentencepiece_codec import Codec, decode_pieces, encode_texts, round_trip, token_ids
from strata.llm.token_counts import Counter, count_tokens
from strata.llm.toxicity import learn, toxic_documents

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(n):
    rng = random.Random(0)
    parts = [*"ab  \n\t'srelv019.,!?é▁ñ中😀́ \x00-ﬁ①", "<|endoftext|>", "<s>", " the", "  ", "Å"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(n)] + ["", " ", "▁", "x" * 3000, " " * 3000]


def same_as_library(model_file):
    own, library = Codec(model_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text in odd_texts(800):
        found, want = own.encode(text), library.encode(text, return_type="proto").pieces
        assert found.ids == [p.id for p in want]
        assert list(zip(found.begins.tolist(), found.ends.tolist(), strict=True)) == [(p.begin, p.end) for p in want]
        assert own.decode(found.ids) == library.decode(found.ids)


def test_codec_without_rules():
    same_as_library(PIECES)


def test_codec_with_compiled_rules(tmp_path):
    """The same pieces behind the normaliser that folds compatible characters and white space."""
    model, rules = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto()
    with open(PIECES, "rb") as f:
        model.ParseFromString(f.read())
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True, escape_whitespaces=True)
    rules.ParseFromString(normaliser.serialized_model_proto())
    model.normalizer_spec.CopyFrom(rules.normalizer_spec)
    path = tmp_path / "folding.model"
    path.write_bytes(model.SerializeToString())
    same_as_library(str(path))


def test_encoding_frames(spark):
    docs = spark.createDataFrame([(1, "Hello  wörld", 5), (2, None, 5), (None, "", 5), (1, "Hello  wörld", 5)], "doc_id long, text string, n_tokens int")
    back = decode_pieces(encode_texts(docs, PIECES), PIECES)
    assert [r.decoded for r in back.collect()] == ["Hello  wörld", "", "", "Hello  wörld"]
    own = docs.selectExpr("*", "'mine' AS pieces", "'mine' AS decoded")
    beside = decode_pieces(encode_texts(own, PIECES, into="found"), PIECES, "found.id", into="back").collect()
    assert [(r.pieces, r.decoded, r.back) for r in beside] == [("mine", "mine", r.decoded) for r in back.collect()]
    assert decode_pieces(encode_texts(own, PIECES), PIECES).collect() == back.select("doc_id", "text", "n_tokens", "pieces", "decoded").collect()
    assert [(r.n_bytes, r.n_tokens > 0) for r in round_trip(docs, PIECES).collect()] == [(13, True), (0, False), (0, False), (13, True)]
    assert all(r.lossless and len(r.ids) == r.n_tokens for r in token_ids(docs, PIECES).collect())
    assert token_ids(docs.limit(0), PIECES).count() == round_trip(docs.limit(0), PIECES).count() == 0


def test_counts_equal_the_library_however_texts_are_cut():
    library, texts = Tokenizer.from_file(BYTES), odd_texts(800)
    want = [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]
    for chunk, overlap in ((32_768, 256), (40, 8), (7, 1)):
        own = Counter(BYTES, chunk, overlap)
        assert [own.count(t) for t in texts] == want


def test_count_frames(spark):
    docs = spark.createDataFrame([(1, "é a", 0), (2, None, 0), (None, "a " * 600, 0)], "doc_id long, text string, n_bytes int")
    found = [(r.doc_id, r.n_bytes, r.over_limit) for r in count_tokens(docs, BYTES).collect()]
    assert found == [(1, 4, False), (2, 0, False), (None, 1200, True)]
    assert count_tokens(docs, PIECES).where("n_tokens > 0").count() == 2


def test_languages_of_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).where("held_out")
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_only_texts_of_no_known_language_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang", F.lit("x").alias("rejected"))
    odd = spark.createDataFrame([(-1, None, None, "x"), (-2, "123 !?", "en", "x"), (None, "", None, "x"), (-3, "жщ ыъэ юёй " * 40, None, "x")], docs.schema)
    kept = in_known_languages(docs.unionByName(odd))
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert in_known_languages(odd.where("lang is null")).count() == 3


def test_texts_of_a_language_left_out_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 100")
    for left_out in ("de", "en", "es", "fr"):
        model = train(docs.where(F.col("lang") != left_out).where("doc_id % 4 != 0"), "text", "lang", "doc_id")
        found = docs.where((F.col("lang") == left_out) | F.expr("doc_id % 4 = 0")).select("lang", predictor(spark, model)("text")["rejected"].cast("int").alias("rejected"))
        shares = {r.foreign: r.share for r in found.groupBy((F.col("lang") == left_out).alias("foreign")).agg(F.avg("rejected").alias("share")).collect()}
        assert shares[True] > 0.95 and shares[False] < 0.02, (left_out, shares)


def test_toxicity_chain_on_held_out_documents(spark, sf001):
    """Made-up insults: a fifth of the rows hold one of three."""
    rows = [(i, f"word{i % 37} text{i % 11} " + ("BLOCKHEAD", "nitwit", "dunce")[i % 3] * (i % 5 == 0) + " more", int(i % 2), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, odd int, toxic int")
    chain = learn(docs.where("doc_id % 4 != 0"), ["odd", "toxic"], vocabulary=200)
    found = chain.predict(docs.where("doc_id % 4 = 0").unionByName(spark.createDataFrame([(None, None, 0, 0)], docs.schema)))
    assert all((r.p_toxic > 0.3) == bool(r.toxic) for r in found.collect())
    # columns of the input may be called as those that models add
    clashing = docs.limit(5).withColumns({"prediction": F.lit("x"), "probability": F.lit("x")})
    assert {r.prediction for r in chain.predict(clashing).collect()} == {"x"}


def test_tables_that_teach_nothing(spark, tmp_path):
    empty = f"{tmp_path}/empty"
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{empty}/labels.parquet")
    assert document_languages(spark, empty).count() == toxic_documents(spark, empty).count() == 0
    unlabelled = f"{tmp_path}/unlabelled"
    spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string").write.parquet(f"{unlabelled}/documents.parquet")
    spark.createDataFrame([(2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{unlabelled}/labels.parquet")
    assert {(r.doc_id, r.lang_pred, r.score) for r in document_languages(spark, unlabelled).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
    assert toxic_documents(spark, unlabelled).count() == 0


def test_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([(i, "plain words of a text", "en") for i in range(40)], "doc_id long, text string, lang string")
    model = train(docs, "text", "lang", "doc_id")
    assert list(model.predict(["\u00bd \u00b2 \u2460", "123 !?", "\u00b2 words"])["language"]) == ["und", "und", "en"]


def test_counts_of_no_documents(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTES).count() == 0

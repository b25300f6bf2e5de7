"""Language identification with interpolated Kneser-Ney character models.

One character n-gram model is learned per language. Counts are kept as sorted arrays of n-gram
hashes, looked up by binary search. A text gets the language under which its letters have the
lowest cross-entropy per character, and is rejected when even that is far above what texts
of the language show that its model hasn't learned from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import read_table, spans_by_size


class NothingToLearn(ValueError):
    """There is no labelled text with letters."""


_LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Powers of two: the numbers of letters for which a cross-entropy limit is held.
_LENGTHS = np.arange(1, 15)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(text: str) -> list[str]:
    """The runs of letters of a text in lower case. Regular expressions take number signs such as
    fractions for letters; they part words like any other sign."""
    words = _LETTERS.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def _hashes(grams: np.ndarray) -> np.ndarray:
    """One 64-bit hash per row of character codes."""
    out = np.full(len(grams), 1469598103934665603, np.uint64)
    for column in grams.T:
        out = (out ^ column.astype(np.uint64)) * _STEP
        out ^= out >> np.uint64(29)
    return out


def word_grams(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of words, one row per letter and word end, padded with spaces on the left;
    and the number of each row's word."""
    pad = " " * (order - 1)
    codes = np.frombuffer((pad + pad.join(w + " " for w in words)).encode("utf-32-le"), "<u4")
    lengths = np.array([len(w) + 1 for w in words])
    ends = np.cumsum(lengths + order - 1)
    word = np.repeat(np.arange(len(words)), lengths)
    within = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    first = (ends - lengths - order + 1)[word] + within
    return codes[first[:, None] + np.arange(order)], word


class KneserNey:
    """Interpolated Kneser-Ney model: for each order the hashes of its n-grams and of their
    contexts, sorted, with counts beside them."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.orders = []
        for _ in range(grams.shape[1]):
            singles, doubles = np.sum(counts == 1), np.sum(counts == 2)
            discount = singles / (singles + 2 * doubles) if singles and doubles else 0.5
            keys = _hashes(grams)
            order = np.argsort(keys)
            contexts, inverse = np.unique(_hashes(grams[:, :-1]), return_inverse=True)
            totals = np.bincount(inverse, counts, len(contexts))
            kinds = np.bincount(inverse, minlength=len(contexts))
            self.orders.append((keys[order], counts[order].astype(float), contexts, totals, kinds, discount))
            # a shorter n-gram counts once for every distinct letter seen before it
            shorter, first, counts = np.unique(_hashes(grams[:, 1:]), return_index=True, return_counts=True)
            grams = grams[first, 1:]
        self.letters = len(self.orders[-1][0]) + 1

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """Probability of each row's last letter after the letters before it."""
        p = np.full(len(grams), 1 / self.letters)
        for size, (keys, counts, contexts, totals, kinds, discount) in enumerate(reversed(self.orders), 1):
            part = grams[:, -size:]
            own, context = _hashes(part), _hashes(part[:, :-1])
            at, seen = _find(keys, own)
            count = np.where(seen, counts[at], 0)
            at, seen = _find(contexts, context)
            mixed = (np.maximum(count - discount, 0) + discount * kinds[at] * p) / totals[at]
            p = np.where(seen, mixed, p)
        return p


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _all_bits(models: list[KneserNey], grams: np.ndarray) -> np.ndarray:
    return np.stack([-np.log2(m.probability(grams)) for m in models], axis=1)


@dataclass
class LanguageModel:
    """The languages' models. Bits for every n-gram that any of them has seen are laid out in
    one table beside the sorted hashes; others are worked out from shorter n-grams. `limits`
    holds, per language and text length, the cross-entropy above which a text is no text of the
    language: halfway to random letters until calibrate() sets it."""

    languages: list[str]
    models: list[KneserNey]
    keys: np.ndarray
    bits: np.ndarray
    limits: np.ndarray
    order: int

    @classmethod
    def build(cls, languages: list[str], grams: list[np.ndarray], counts: list[np.ndarray]) -> LanguageModel:
        order = grams[0].shape[1]
        models = [KneserNey(g, n) for g, n in zip(grams, counts, strict=True)]
        every = np.concatenate(grams)
        keys, first = np.unique(_hashes(every), return_index=True)
        bits = _all_bits(models, every[first])
        noise = np.random.default_rng(0).choice(np.unique(every[every != ord(" ")]), (20_000, order))
        limits = []
        for k, (model, g, n) in enumerate(zip(models, grams, counts, strict=True)):
            usual = np.average(_all_bits([model], g)[:, 0], weights=n)
            limits.append((usual + _all_bits([model], noise)[:, 0].mean()) / 2 + 4 / np.sqrt(2.0**_LENGTHS))
        return cls(languages, models, keys, bits, np.array(limits), order)

    def pieces(self, text: str, language: str) -> pd.DataFrame:
        """length (as a power of two) and cross-entropy under `language` of a text's pieces of every length."""
        words = letter_runs(text)
        costs, sizes = self.word_costs(words)[:, self.languages.index(language)], np.array([len(w) + 1 for w in words], int)
        starts, found = np.cumsum(sizes) - sizes, []
        for length in _LENGTHS:
            first = np.flatnonzero(np.diff(starts >> length, prepend=-1))
            if len(first):
                letters = np.add.reduceat(sizes, first)
                found.append(pd.DataFrame({"length": np.log2(letters).round().astype(int), "entropy": np.add.reduceat(costs, first) / letters}))
            if len(first) < 2:
                break
        return pd.concat(found) if found else pd.DataFrame({"length": [], "entropy": []})

    def calibrate(self, seen: pd.DataFrame) -> None:
        """Set limits from the median and the 0.99 quantile (`middle`, `high`) of the cross-entropies
        of unlearned pieces per `lang` and `length`. The limit lies twice as far above the quantile
        as that above the median, so that unusual texts of the language stay. Lengths with fewer
        than 100 `pieces` tell too little; the limit of the next shorter length holds for them."""
        for lang, part in seen[seen["pieces"] >= 100].sort_values("length").groupby("lang"):
            self.limits[self.languages.index(lang)] = np.interp(_LENGTHS, part["length"], 3 * part["high"] - 2 * part["middle"])

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Bits per word (rows) and language (columns)."""
        out = np.zeros((len(words), len(self.models)))
        for start, end in spans_by_size([len(w) for w in words], 200_000):
            grams, word = word_grams(words[start:end], self.order)
            at, seen = _find(self.keys, _hashes(grams))
            bits = self.bits[at]
            if not seen.all():
                bits[~seen] = _all_bits(self.models, grams[~seen])
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[start:end] = np.add.reduceat(bits, first, axis=0)
        return out

    def text_costs(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits per text and language, letters per text, and letters of its distinct words; a
        word that occurs often in these texts is looked up once."""
        found = [letter_runs(t or "") for t in texts]
        if not any(found):
            return np.zeros((len(texts), len(self.models))), np.zeros(len(texts)), np.zeros(len(texts))
        codes, words = pd.factorize(np.array([w for ws in found for w in ws], dtype=object))
        text = np.repeat(np.arange(len(texts)), [len(ws) for ws in found])
        costs, sizes = self.word_costs(list(words)), np.array([len(w) + 1 for w in words])
        bits = np.stack([np.bincount(text, costs[codes, k], len(texts)) for k in range(len(self.models))], axis=1)
        own, word = np.divmod(pd.unique(text * len(words) + codes), len(words))
        return bits, np.bincount(text, sizes[codes], len(texts)), np.bincount(own, sizes[word], len(texts))

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """language, score, cross_entropy and rejected per text; see identify()."""
        bits, letters, distinct = self.text_costs(texts)
        has = letters > 0
        entropy = bits / np.maximum(letters, 1)[:, None]
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        score = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
        length = np.log2(np.maximum(distinct, 1))  # a word said again tells nothing new
        limit = np.array([np.interp(n, _LENGTHS, self.limits[k]) for n, k in zip(length, best, strict=True)])
        return pd.DataFrame(
            {
                "language": np.where(has, np.array(self.languages, object)[best], UNKNOWN),
                "score": np.where(has, score, 0.0),
                "cross_entropy": np.where(has, lowest, np.nan),
                "rejected": ~has | (lowest > limit),
            }
        )


def train(docs: DataFrame, text_col: str, lang_col: str, id_col: str, docs_per_language: int = 1500, order: int = 4) -> LanguageModel:
    """Learn one model per language from a sample of its labelled documents.

    The sample is bounded: each document enters with such a chance that about
    `docs_per_language` do per language, decided by a hash of its id. Sampled texts are used
    whole, and their n-grams are counted in Spark, so only distinct n-grams reach the driver.
    Rejection limits come from a quarter of the sample under models of the other three.
    Rows with a null text, language or id teach nothing.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(id_col).cast("string").alias("id")).dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        raise NothingToLearn("no labelled text to learn languages from")
    chance = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))]), F.col("lang"))
    sample = known.where(chance < share).withColumn("aside", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (lang, aside), texts in batch.groupby(["lang", "aside"])["text"]:
                for start, end in spans_by_size([len(t) for t in texts], 2_000_000):
                    words = pd.Series([w for t in texts.iloc[start:end] for w in letter_runs(t)], dtype=object).value_counts()
                    if len(words):
                        grams, word = word_grams(list(words.index), order)
                        keys, first, inverse = np.unique(_hashes(grams), return_index=True, return_inverse=True)
                        times = np.bincount(inverse, words.to_numpy()[word]).astype(np.int64)
                        yield pd.DataFrame({"lang": lang, "gram": [g.astype("<u4").tobytes() for g in grams[first]], "n": times, "learned": 0 if aside else times})

    sums = [F.sum(c).alias(c) for c in ("n", "learned")]
    counts = sample.mapInPandas(count, "lang string, gram binary, n long, learned long").groupBy("lang", "gram").agg(*sums).toPandas()
    if not len(counts):
        raise NothingToLearn("no letters to learn languages from")

    def build(column: str) -> LanguageModel:
        parts = sorted(counts[counts[column] > 0].groupby("lang"), key=lambda x: x[0])
        grams = [np.frombuffer(b"".join(part["gram"]), "<u4").reshape(-1, order) for _, part in parts]
        return LanguageModel.build([lang for lang, _ in parts], grams, [part[column].to_numpy() for _, part in parts])

    model = build("n")
    if not counts["learned"].any():
        return model
    sent = known.sparkSession.sparkContext.broadcast(build("learned"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if lang in sent.value.languages:
                    yield sent.value.pieces(text, lang).round(2).assign(lang=lang)

    seen = sample.where("aside").mapInPandas(measure, "lang string, length int, entropy double").groupBy("lang", "length")
    model.calibrate(seen.agg(F.count("entropy").alias("pieces"), F.percentile("entropy", 0.5).alias("middle"), F.percentile("entropy", 0.99).alias("high")).toPandas())
    return model


def predictor(spark: SparkSession, model: LanguageModel):
    """A function of a text column that gives language, score, cross_entropy and rejected.

    The language has the lowest cross-entropy per character, ties going to the first by name;
    score is its posterior chance against the other languages. A text is rejected when it is
    null, has no letter (language 'und', score 0), or has a cross-entropy well above that of
    nearly all texts of the language that are about as long.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double, cross_entropy double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            runs = spans_by_size([len(t or "") for t in texts], 2_000_000)
            yield pd.concat([sent.value.predict(list(texts[a:b])) for a, b in runs], ignore_index=True)

    return predict


def in_known_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose text is in one of the languages that the labelled rows among
    them teach; a table without any labelled text is returned whole."""
    try:
        model = train(docs, text_col, lang_col, id_col)
    except NothingToLearn:
        return docs
    return docs.where(~predictor(docs.sparkSession, model)(F.col(text_col))["rejected"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; `held_out` marks
    the last quarter, on which accuracy can be measured. If no document teaches a language, none is known:
    every text is 'und', with score 0."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    try:
        language = predictor(spark, train(docs.where(~held_out), "text", "lang", "doc_id"))(F.col("text"))
    except NothingToLearn:
        language = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("cross_entropy"), F.lit(True).alias("rejected"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.cross_entropy", "found.rejected")

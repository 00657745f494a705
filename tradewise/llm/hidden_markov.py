"""A hidden Markov language model over the whole vocabulary of a corpus.

States emit word classes, and a class emits its words by their corpus counts. The
most frequent words are classes of their own; all others share a class with the
words of the same ending. So the state parameters have a fixed size, whatever the
vocabulary, and a text's probability is the product of a class-sequence likelihood
(forward recursion) and of one factor per word, which needs no order.

Words too rare to send to every task are looked up with a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.llm.texts import fold, read_table, stored

STATES = 8
SEED = 7
# Training ends when a round raises the log-likelihood by less than this share.
LEAST_GAIN = 2e-3
# Frequent words make up at least this share of all tokens each, so there are at
# most 1 / FREQUENT of them.
FREQUENT = 5e-6
OWN_CLASSES = 4096
ENDINGS = 4096
CLASSES = OWN_CLASSES + ENDINGS
PAD = CLASSES
END = b""
# Training cuts the texts into sequences of this many tokens. A sequence that goes on
# with a text starts with the last token before the cut, so every move is counted.
SEQUENCE = 64
BLOCK = 2048
# Texts that are scored together; bounds the memory of a task.
TEXTS = 2000


def tokens(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts; each task adds up what it reads."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n: Counter[bytes] = Counter()
            for text in batch.column(0):
                n.update(tokens(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(n.keys(), pa.binary()), pa.array(map(ending, n), pa.int32()),
                 pa.array(n.values(), pa.int64())], ["word", "ending", "n"])

    return (docs.select("text").mapInArrow(count, "word binary, ending int, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """What every task may know of the vocabulary: totals, and the frequent words.

    ``index`` numbers the frequent words; ``counts`` and ``own`` hold their counts and
    classes, and one more entry for all other words. ``class_total`` is the
    denominator of a word's share of its class.
    """

    total: int
    distinct: int
    index: dict[bytes, int]
    counts: np.ndarray
    own: np.ndarray
    class_total: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        rows = counts.where(F.col("n") >= FREQUENT * total).select("word", "ending", "n").collect()
        rows.sort(key=lambda r: (-r["n"], bytes(r["word"])))
        number, endings = np.zeros(len(rows) + 1), np.zeros(len(rows) + 1, dtype=np.int64)
        for rank, r in enumerate(rows):
            number[rank], endings[rank] = r["n"], r["ending"]
        own = OWN_CLASSES + endings
        alone = slice(0, min(OWN_CLASSES, len(rows)))
        own[alone] = np.arange(alone.stop)
        shared = np.full(CLASSES + 1, 0.5)
        for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
            shared[OWN_CLASSES + r["ending"]] += r["n"] + 0.5 * r["words"]
        np.subtract.at(shared, OWN_CLASSES + endings[alone], number[alone] + 0.5)
        return cls(total, distinct, {bytes(r["word"]): i for i, r in enumerate(rows)}, number,
                   own.astype(np.int16), shared)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The numbers of the frequent words, the classes of all words, and the other words."""
        number = self.index.get
        found = np.array([number(w, -1) for w in words])
        classes, rare = self.own[found], np.flatnonzero(found < 0)
        others = [words[i] for i in rare.tolist()]
        classes[rare] = [OWN_CLASSES + ending(w) for w in others]
        return found[found >= 0], classes, others

    @property
    def base_total(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)


@dataclass
class Model:
    """``start``: first state; ``moves``: state to state; ``emits``: class given state, then 1 for PAD.

    ``within`` is the state at a token inside a text. Only training needs it, where a text is cut.
    """

    start: np.ndarray
    within: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def first(cls, class_counts: np.ndarray) -> Model:
        """States that tend to last and differ at random from the corpus mean."""
        noise = np.random.default_rng(SEED).uniform(0.5, 1.5, (CLASSES, STATES))
        moves = np.full((STATES, STATES), 0.1 / (STATES - 1))
        np.fill_diagonal(moves, 0.9)
        return cls.of_counts(np.ones(STATES), np.ones(STATES), moves, (class_counts[:, None] + 0.5) * noise)

    @classmethod
    def of_counts(cls, start: np.ndarray, within: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
        start, within, moves, emits = start + 1e-3, within + 1e-3, moves + 1e-3, emits + 1e-3
        return cls(start / start.sum(), within / within.sum(), moves / moves.sum(axis=1, keepdims=True),
                   np.vstack([emits / emits.sum(axis=0), np.ones(STATES)]))

    def log_likelihood(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Exact log10 likelihood of each class sequence by the scaled forward recursion.

        All sequences advance together, the longest first, and leave as they end.
        """
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        lengths = np.array([len(sequences[i]) for i in order])
        flat = np.concatenate([sequences[i] for i in order])
        starts = np.cumsum(lengths) - lengths
        alpha = np.broadcast_to(self.start, (len(order), STATES))
        logs = np.zeros(len(order))
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        for step, n in enumerate(active.tolist()):
            alpha = (alpha[:n] @ self.moves if step else alpha) * self.emits[flat[starts[:n] + step]]
            scale = alpha.sum(axis=1)
            alpha = alpha / scale[:, None]
            logs[:n] += np.log10(scale)
        out = np.empty(len(order))
        out[order] = logs
        return out

    def expected(self, block: np.ndarray) -> tuple[np.ndarray, ...]:
        """Baum-Welch counts of the sequences from ``pieces``, and their log-likelihood.

        The counts are those of starts, of states at cuts, of moves and of emissions. The
        token that a sequence repeats from before a cut emits nothing again.
        """
        seen = block.T.copy()
        goes_on = seen[0] < 0
        seen[0, goes_on] = ~seen[0, goes_on]
        steps, width = seen.shape
        chance = self.emits[seen]
        alpha, scale = np.empty((steps, width, STATES)), np.empty((steps, width, 1))
        now = np.where(goes_on[:, None], self.within, self.start)
        for t in range(steps):
            now = (now @ self.moves if t else now) * chance[t]
            scale[t] = now.sum(axis=1, keepdims=True)
            now = alpha[t] = now / scale[t]
        beta, moves = np.ones((width, STATES)), np.zeros((STATES, STATES))
        for t in range(steps - 1, 0, -1):
            ahead = chance[t] * beta / scale[t]
            moves += alpha[t - 1].T @ (ahead * (seen[t] != PAD)[:, None])
            beta = ahead @ self.moves.T
            alpha[t - 1] *= beta
        start, within = alpha[0, ~goes_on].sum(axis=0), alpha[0, goes_on].sum(axis=0)
        alpha[0, goes_on], scale[0, goes_on] = 0, 1
        flat = seen.ravel()
        emits = np.stack([np.bincount(flat, alpha[:, :, s].ravel(), CLASSES + 1)[:CLASSES]
                          for s in range(STATES)], axis=1)
        return start, within, moves * self.moves, emits, np.log(scale).sum()


def pieces(classes: np.ndarray) -> np.ndarray:
    """A text's classes in padded rows of SEQUENCE.

    Every row but the first repeats the last class of the row before, inverted to mark it.
    """
    step = SEQUENCE - 1
    count = max(1, -(-(len(classes) - 1) // step))
    padded = np.pad(classes, (0, count * step + 1 - len(classes)), constant_values=PAD)
    rows = np.lib.stride_tricks.sliding_window_view(padded, SEQUENCE)[::step].copy()
    rows[1:, 0] = ~rows[1:, 0]
    return rows


def training_sequences(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The class sequences of all texts, cut into pieces, many in each binary row."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = []
            for text in batch.column(0):
                _, classes, _ = shared.value.look_up(tokens(text.as_py()))
                blocks.append(pieces(classes))
            rows = np.concatenate(blocks) if blocks else np.empty((0, SEQUENCE), np.int16)
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows[i:i + BLOCK].tobytes() for i in range(0, len(rows), BLOCK)], pa.binary())],
                ["classes"])

    return docs.select("text").mapInArrow(cut, "classes binary")


def retrained(sequences: DataFrame, model: Model) -> tuple[Model, float]:
    """One Baum-Welch round: tasks add up expected counts, Spark adds up those of the tasks.

    Returns the new model and the log-likelihood under the old one.
    """
    sizes = (STATES, STATES, STATES * STATES, STATES * CLASSES, 1)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes))
        for batch in batches:
            for row in batch.column(0):
                block = np.frombuffer(row.as_py(), dtype=np.int16).reshape(-1, SEQUENCE)
                total += np.concatenate([np.ravel(c) for c in model.expected(block)])
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], ["place", "n"])

    sums = sequences.mapInArrow(expect, "place long, n double").groupBy("place").agg(F.sum("n").alias("n"))
    found, total = sums.toPandas(), np.zeros(sum(sizes))
    total[found["place"].to_numpy()] = found["n"].to_numpy()
    start, within, moves, emits, log = np.split(total, np.cumsum(sizes)[:-1])
    return (Model.of_counts(start, within, moves.reshape(STATES, STATES), emits.reshape(CLASSES, STATES)),
            float(log[0]))


def train(docs: DataFrame) -> tuple[DataFrame, Vocabulary, Model]:
    """Count the words of all texts and fit the states to them.

    Returns the stored word counts, their summary and the model. Null texts count
    as empty: only their end is learned from.
    """
    counts = stored(word_counts(docs), "word-counts")
    vocabulary = Vocabulary.of(counts)
    sequences = stored(training_sequences(docs, vocabulary), "word-classes")
    model = Model.first(np.bincount(vocabulary.own, vocabulary.counts, CLASSES))
    before, gain = -np.inf, np.inf
    while gain > LEAST_GAIN:
        model, log = retrained(sequences, model)
        gain, before = (log - before) / max(abs(log), 1.0), log
    return counts, vocabulary, model


PARTS = ("n_tokens long, n_known long, base double, model double, "
         "rare array<struct<word: binary, ending: int, times: int>>")


def partial_scores(docs: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """Per row of (doc_id, text): scores but for the factors of rare words, which are listed."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, fitted = shared.value
        base = np.log10((known.counts + 0.5) / known.base_total)
        own = np.where(known.own < OWN_CLASSES, 0, np.log10((known.counts + 0.5) / known.class_total[known.own]))
        kind = pa.list_(pa.struct([("word", pa.binary()), ("ending", pa.int32()), ("times", pa.int32())]))
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            rows, sequences = [], []
            for text in batch.column(1):
                words = tokens(text.as_py())
                found, classes, others = known.look_up(words)
                sequences.append(classes)
                rare = Counter(others)
                rows.append((len(words), len(found), base[found].sum(), own[found].sum(),
                             [(w, ending(w), n) for w, n in rare.items()]))
            n, hits, first, second, rare = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(hits), pa.array(first),
                 pa.array(np.array(second) + fitted.log_likelihood(sequences)), pa.array(rare, kind)],
                ["doc_id", "n_tokens", "n_known", "base", "model", "rare"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {key}, {PARTS}")


def scored(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """Per row: n_tokens, n_known, train_tokens, base_score and score, both log10 probabilities.

    ``docs`` has doc_id and text. A null text is scored as an empty one, which is
    just its end. Rows that repeat a doc_id are scored one by one.
    """
    parts = stored(partial_scores(docs, vocabulary, model).withColumn("row", F.monotonically_increasing_id()),
                   "partial-scores")
    rare = parts.select("row", F.explode("rare").alias("w")).select("row", "w.*")
    totals = docs.sparkSession.createDataFrame(
        [(e, float(t)) for e, t in enumerate(vocabulary.class_total[OWN_CLASSES:CLASSES])],
        "ending int, class_total double")
    n = F.coalesce("n", F.lit(0))

    def summed(share_of: Column) -> Column:
        return F.sum(F.col("times") * F.log10((n + 0.5) / share_of))

    looked_up = (rare.join(counts.select("word", "n").hint("shuffle_hash"), "word", "left")
                 .join(F.broadcast(totals), "ending")
                 .groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("more_known"),
                                     summed(F.lit(vocabulary.base_total)).alias("more_base"),
                                     summed(F.col("class_total")).alias("more_model")))
    zero = F.lit(0)
    return parts.drop("rare").join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("model") + F.coalesce("more_model", zero)).alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model learned from four folds of five."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = scored(docs, *train(docs.where(fold(F.col("doc_id")) != 1)))
    return found.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")

"""Text likelihood over all subword segmentations.

A word can be spelled by the pieces of a subword vocabulary in many ways. Its
probability is the sum over all of them, each the product of its pieces'
probabilities, and a forward recursion over the word's characters adds them up
without listing them. Words that the training text holds and new ones are
scored alike. The vocabulary is an existing one. The pieces' probabilities start as
their shares in its own segmentation of the training text, and a few rounds of
expectation maximisation replace them by their shares over all spellings of
every training word. Only some pieces can start a word, so a word's first piece and the later ones have shares of their
own, and the probabilities of all words sum to at most 1.

Word counts and spelled probabilities are computed once per distinct word of
the corpus, in a table that stays distributed. The most frequent words are
broadcast, a fixed number; every text is scored in one pass that looks them up,
and only words outside them are joined by a shuffle.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from batchlens.llm.words import record_batch, utf8
from batchlens.storage import ensure_checkpoint_dir

FREQUENT_WORDS = 1 << 18
LONGEST_FREQUENT = 64     # bytes
COUNTED_AT_ONCE = 500_000 # distinct words that a task holds before it hands counts on
ADDED = 0.1               # smoothing of piece and word counts
START = "▁"          # how the vocabulary writes the start of a word
BYTES = [f"<0x{b:02X}>" for b in range(256)]   # and single bytes
FILLER = "\ud800"     # no text in UTF-8 holds it
SPELLED_AT_ONCE = 1 << 14   # characters
ROUNDS = 2           # of expectation maximisation


@functools.cache
def pieces(vocabulary_path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path)


class Lattice:
    """Log probabilities of pieces, and of words summed over their spellings.

    Words of about one length are spelled side by side: shorter ones are filled up
    with a mark that has one spelling of probability 1.
    """

    def __init__(self, counts: dict[str, float], words: float):
        """`counts` has the count of every piece of the vocabulary in `words`
        words, each of which ends once."""
        spelled = {p: n + ADDED for p, n in counts.items() if p not in BYTES}
        spelled_bytes = [counts.get(b, 0) + ADDED for b in BYTES]
        first = sum(n for p, n in spelled.items() if p.startswith(START))
        later = sum(spelled.values()) - first + sum(spelled_bytes) + words + ADDED
        self.log = {p: math.log(n / (first if p.startswith(START) else later)) for p, n in spelled.items()}
        self.bytes = [math.log(n / later) for n in spelled_bytes]
        self.end = math.log((words + ADDED) / later)
        self.longest = max(map(len, counts), default=1)
        # A tree of the pieces' endings, read from their last character on. Node 1 is
        # the empty ending, 0 stands for none.
        self.nodes = {"": 1}
        for piece in [*self.log, FILLER]:
            for at in range(len(piece) - 1, -1, -1):
                self.nodes.setdefault(piece[at:], len(self.nodes) + 1)
        self.values = np.full(len(self.nodes) + 1, -np.inf)
        self.values[[self.nodes[p] for p in self.log]] = list(self.log.values())
        self.values[self.nodes[FILLER]] = 0.0
        self.spelled = {FILLER}   # characters that are no pieces and have got a value
        self._sort_nodes()

    def word(self, text: str) -> float:
        """Natural log of the word's probability. A character outside the
        vocabulary is spelled by its bytes."""
        return float(self.words([text])[0])

    def words(self, texts: list[str]) -> np.ndarray:
        """`word` of each text."""
        found = np.empty(len(texts))
        for rows, block in self._blocks(texts):
            found[rows] = self._forward(block, self._pieces_before(block))[-1] + self.end
        return found

    def expected_counts(self, texts: list[str], times: np.ndarray) -> dict[str, float]:
        """How often each piece occurs in words that occur `times` times, every
        spelling weighed by its share of the word's probability."""
        counts = np.zeros(len(self.values))
        for rows, block in self._blocks(texts):
            counts.resize(len(self.values), refcheck=False)
            before = self._pieces_before(block)
            forward = self._forward(block, before)
            backward = np.full(forward.shape, -np.inf)
            backward[-1] = np.log(times[rows]) - forward[-1]
            for end in range(len(forward) - 1, 0, -1):
                nodes = before(end)
                starts = slice(end - len(nodes), end)
                onward = self.values[nodes] + backward[end]
                np.add.at(counts, nodes, np.exp(forward[starts][::-1] + onward))
                backward[starts] = np.logaddexp(backward[starts], onward[::-1])
        found: Counter = Counter({piece: counts[self.nodes[piece]] for piece in self.log})
        for character in self.spelled - {FILLER}:
            for b in character.encode():
                found[BYTES[b]] += counts[self.nodes[character]]
        return found

    def _sort_nodes(self) -> None:
        longer = {(self.nodes[e[1:]] << 21) + ord(e[0]): node for e, node in self.nodes.items() if e}
        self.steps = np.array(sorted(longer))
        self.reached = np.array([longer[k] for k in self.steps.tolist()])

    def _spell_by_bytes(self, characters: set[str]) -> None:
        """Give characters outside the vocabulary the value of their bytes."""
        for c in sorted(characters):
            self.nodes.setdefault(c, len(self.nodes) + 1)
        self.values = np.append(self.values, np.full(len(self.nodes) + 1 - len(self.values), -np.inf))
        for c in characters:
            self.values[self.nodes[c]] = sum(self.bytes[b] for b in c.encode())
        self.spelled |= characters
        self._sort_nodes()

    def _blocks(self, texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
        """Texts of similar length filled up to one length, and their places in the list."""
        # Words hold no space, so it stands for a mark that starts nothing.
        marked = [START + t.replace(START, " ") for t in texts]
        if new := set().union(*marked) - self.log.keys() - self.spelled:
            self._spell_by_bytes(new)
        rows: list[int] = []
        for row in sorted(range(len(texts)), key=lambda i: len(marked[i])):
            if rows and (len(rows) + 1) * len(marked[row]) > SPELLED_AT_ONCE:
                yield rows, [marked[i].ljust(len(marked[rows[-1]]), FILLER) for i in rows]
                rows = []
            rows.append(row)
        if rows:
            yield rows, [marked[i].ljust(len(marked[rows[-1]]), FILLER) for i in rows]

    def _pieces_before(self, block: list[str]) -> Callable[[int], np.ndarray]:
        """A function of a position that gives the nodes of the endings there, by
        length and word. They are found for a stretch of positions at once and kept
        for two stretches, so a word of any length takes bounded memory for them."""
        codes = np.frombuffer("".join(block).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(block), -1).T.astype(np.int64)

        @functools.lru_cache(maxsize=2)
        def stretch(number: int) -> np.ndarray:
            first = number * SPELLED_AT_ONCE
            last = min(len(codes), first + SPELLED_AT_ONCE)
            found = np.zeros((last - first, min(self.longest, last), len(block)), np.int32)
            nodes = np.ones((last - first, len(block)), np.int64)
            for length in range(found.shape[1]):
                short = max(0, length - first)   # positions with fewer characters before them
                nodes[:short] = 0
                live = np.nonzero(nodes)
                steps = (nodes[live] << 21) + codes[live[0] + first - length, live[1]]
                at = np.minimum(np.searchsorted(self.steps, steps), len(self.steps) - 1)
                nodes[live] = np.where(self.steps[at] == steps, self.reached[at], 0)
                found[:, length] = nodes
            return found

        def before(end: int) -> np.ndarray:
            number, at = divmod(end - 1, SPELLED_AT_ONCE)
            return stretch(number)[at, :end]
        return before

    def _forward(self, block: list[str], before: Callable[[int], np.ndarray]) -> np.ndarray:
        """Log probability of all ways to spell each word up to each position."""
        forward = np.zeros((len(block[0]) + 1, len(block)))
        for end in range(1, len(forward)):
            nodes = before(end)
            ways = forward[end - len(nodes):end][::-1] + self.values[nodes]
            most = ways.max(axis=0)
            forward[end] = most + np.log(np.exp(ways - most).sum(axis=0))
        return forward


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and how often the training texts hold them, other texts' words with 0."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])
    counts: Counter = Counter()
    for batch in batches:
        for text, learn in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
            words = text.lower().split()
            counts.update(words if learn else dict.fromkeys(words, 0))
            if len(counts) > COUNTED_AT_ONCE:
                yield record_batch(schema, list(counts), list(counts.values()))
                counts.clear()
    yield record_batch(schema, list(counts), list(counts.values()))


def _piece_counts(words: DataFrame, vocabulary_path: str) -> dict[str, float]:
    """Count of every piece in the vocabulary's own segmentation of the training
    texts' words. One row per piece comes to the driver."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pieces(vocabulary_path)
        counts = np.zeros(model.get_piece_size())
        for batch in batches:
            texts = [w.decode() for w in batch.column(0).to_pylist()]
            spelled = model.encode(texts, num_threads=1)
            times = np.repeat(batch.column(1).to_numpy(), [len(ids) for ids in spelled])
            counts += np.bincount([i for ids in spelled for i in ids], times, minlength=len(counts))
        found = np.flatnonzero(counts)
        yield record_batch(pa.schema([("piece", pa.int64()), ("n", pa.float64())]), found, counts[found])

    counted = words.filter("n > 0").select("word", "n").mapInArrow(count, "piece long, n double")
    found = {r["piece"]: r["total"] for r in counted.groupBy("piece").agg(F.sum("n").alias("total")).collect()}
    model = pieces(vocabulary_path)
    return {model.id_to_piece(i): found.get(i, 0.0) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}


def _expected_counts(words: DataFrame, lattice: Broadcast) -> dict[str, float]:
    """Count of every piece over all spellings of the training texts' words. One
    row per piece comes to the driver."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(lattice.value.expected_counts([w.decode() for w in batch.column(0).to_pylist()], batch.column(1).to_numpy()))
        yield record_batch(pa.schema([("piece", pa.string()), ("n", pa.float64())]), list(counts), list(counts.values()))

    counted = words.filter("n > 0").select("word", "n").mapInArrow(count, "piece string, n double")
    # Rounded, so that the order in which tasks end leaves no trace.
    return {r["piece"]: r["total"] for r in counted.groupBy("piece").agg(F.round(F.sum("n"), 3).alias("total")).collect()}


def _most_frequent(table: DataFrame) -> DataFrame:
    """The words above the lowest count level that keeps them within FREQUENT_WORDS."""
    short = table.filter((F.length("word") <= LONGEST_FREQUENT) & (F.col("n") > 0))
    level = F.floor(8 * F.log2("n"))   # eight levels for each doubling, so a few hundred in all
    levels = sorted(((r["level"], r["words"]) for r in
                     short.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect()), reverse=True)
    lowest, words = math.inf, 0
    for at, more in levels:
        words += more
        if words > FREQUENT_WORDS:
            break
        lowest = at
    return short.filter(level >= lowest)


def text_likelihood(docs: DataFrame, id_col: str, text_col: str, learn: Column, vocabulary_path: str,
                    rounds: int = ROUNDS) -> DataFrame:
    """Score every whole text with a model learned from the rows where `learn` holds.

    Tokens are the words, A-Z in lower case, and one end per text. Returns one
    row per input row: id, n_tokens, n_known (tokens that the training texts
    hold), train_tokens, base_score (log10 under word frequencies with 0.1
    added to each count, one count more for all unseen words) and score (log10
    under the lattice model). Null and empty texts are an end alone. Null ids
    stay null; repeated rows score each; an empty table gives an empty result.
    `vocabulary_path` is a sentencepiece file that executors read under the
    same path; `rounds` of expectation maximisation refine its pieces' scores.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    kind = dict(rows.dtypes)["id"]
    words = rows.select("text", "learn").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n")).checkpoint()
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    texts = rows.filter("learn").count()
    tokens, distinct = totals[0] + texts, totals[1] + (texts > 0)
    counts = _piece_counts(words, vocabulary_path)
    lattice = spark.sparkContext.broadcast(Lattice(counts, float(totals[0])))
    for _ in range(rounds):
        counts = dict.fromkeys(counts, 0.0) | _expected_counts(words, lattice)
        lattice = spark.sparkContext.broadcast(Lattice(counts, float(totals[0])))
    base_total = tokens + ADDED * (distinct + 1)
    # A token is a word or the end of its text.
    is_word, is_end = (math.log10((n + ADDED) / (tokens + 2 * ADDED)) for n in (totals[0], texts))

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = is_word + lattice.value.words([w.decode() for w in batch.column(0).to_pylist()]) / math.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=["word", "n", "score"])

    table = words.mapInArrow(spell, "word binary, n long, score double").withColumn(
        "base", F.log10((F.col("n") + ADDED) / F.lit(base_total))).checkpoint()
    top = _most_frequent(table).toPandas()
    end = [float(texts > 0), math.log10((texts + ADDED) / base_total), is_end]
    frequent = spark.sparkContext.broadcast((
        {bytes(w): i for i, w in enumerate(top["word"])},
        np.column_stack([top["n"] > 0, top["base"], top["score"]]).astype(float).reshape(-1, 3)))

    found = pa.struct([("id", rows.select("id").limit(0).toArrow().schema.field(0).type), ("n_tokens", pa.int64()),
                       ("known", pa.float64()), ("base", pa.float64()), ("score", pa.float64())])

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with the sums of its frequent words, and a row for
        each other word. Text rows carry a key that no word can be."""
        from pyspark import TaskContext
        row = TaskContext.get().partitionId() << 40
        places, values = frequent.value
        schema = pa.schema([("row", pa.int64()), ("word", pa.binary()), ("text", found)])
        for batch in batches:
            keys, others, sums = [], [], []
            for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                row += 1
                tokens = text.lower().split()
                at = [places.get(t, -1) for t in tokens]
                known, base, score = end
                if at:
                    at = np.array(at)
                    sums_of = values[at[at >= 0]].sum(axis=0)
                    known, base, score = known + sums_of[0], base + sums_of[1], score + sums_of[2]
                    missing = np.flatnonzero(at < 0).tolist()
                else:
                    missing = []
                keys.extend([row] * (1 + len(missing)))
                others.append(b" %d" % row)
                others.extend(tokens[i] for i in missing)
                sums.append({"id": key, "n_tokens": len(tokens) + 1, "known": known, "base": base, "score": score})
                sums.extend([None] * len(missing))
            yield record_batch(schema, keys, others, sums)

    looked_up = rows.select("id", "text").mapInArrow(
        look_up, f"row long, word binary, text struct<id:{kind},n_tokens:long,known:double,base:double,score:double>")
    joined = looked_up.join(table, "word", "left")
    # Every text has one text row, so the maximum finds its id and length.
    return joined.groupBy("row").agg(
        F.max("text.id").alias(id_col), F.max("text.n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("text.known", (F.col("n") > 0).cast("double"))).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum(F.coalesce("text.base", "base")).alias("base_score"),
        F.sum(F.coalesce("text.score", table["score"])).alias("score")).drop("row")

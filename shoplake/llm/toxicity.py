"""Toxicity scores from a small convolutional network over hashed words.

Words are hashed into a table of embeddings. Filters of several widths slide over
them, each keeps its strongest response in the text, and a logistic layer weighs
those. The network learns from every labelled document: in each round, tasks train
copies of it on their share of the documents, and the copies are averaged. A threshold
is then calibrated for each language.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from shoplake.llm.texts import broadcast_if_few, checkpointed, slices, word_hashes


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Documents whose labels training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def plain_words(text: str = "text") -> Column:
    """The text in small letters, with a space for whatever is no letter or digit."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")


class ConvolutionalClassifier:
    """Embeddings, filters, max pooling and a logistic layer, over texts as arrays of word hashes."""

    def __init__(self, buckets: int = 1 << 21, size: int = 4, filters: int = 8, widths: Sequence[int] = (1, 2, 3), seed: int = 1):
        rng = np.random.default_rng(seed)
        self.buckets = buckets
        self.table = np.zeros((buckets + 1, size), np.float32)  # the last row pads texts shorter than a filter
        self.filters = [rng.normal(0, 0.5, (w, size, filters)).astype(np.float32) for w in widths]
        for f in self.filters:  # a start that lets filters answer to the first component, the words' own leaning
            f[:, 0, :] = np.abs(f[:, 0, :])
        self.weights = np.full(len(widths) * filters, 0.1, np.float32)
        self.bias = np.float32(-1.0)

    def rows(self, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Table rows of the words, with padding behind each text, and where each text begins."""
        pad = max(len(f) for f in self.filters)
        padded = np.repeat(sizes, 1) + pad
        starts = np.cumsum(padded) - padded
        rows = np.full(int(padded.sum()), self.buckets)
        place = np.arange(len(hashes)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        rows[place] = hashes % np.uint64(self.buckets)
        return rows, starts

    def responses(self, rows: np.ndarray, filters: np.ndarray) -> np.ndarray:
        """What the filters answer at each word; the last ones wrap round but hold only padding."""
        words = self.table[rows]
        total = words @ filters[0]
        for k in range(1, len(filters)):
            total[:-k] += words[k:] @ filters[k]
        return total

    def pooled(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.hstack([np.maximum.reduceat(self.responses(rows, f), starts, axis=0) for f in self.filters])

    def scores(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The chance that each text is toxic."""
        if not len(sizes):
            return np.zeros(0)
        features = self.pooled(*self.rows(hashes, sizes))
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30).astype(float)))

    def start(self, clean: np.ndarray, toxic: np.ndarray, share: float, seed: int = 1) -> dict:
        """Starts the embeddings from how each word leans; returns the state of AdaGrad.

        ``clean`` and ``toxic`` count the texts of each kind that hold a word, ``share`` of all texts
        are toxic. The first component says by how many deviations a word is commoner in toxic
        texts than by chance.
        """
        rng = np.random.default_rng(seed)
        self.table[:-1, 1:] = 0.05 * rng.standard_normal((self.buckets, self.table.shape[1] - 1), np.float32)
        n = clean + toxic
        self.table[:-1, 0] = (toxic - n * share) / np.sqrt(n * share * (1 - share) + 1) / 4
        squares = {"table": np.full(self.buckets + 1, 0.01, np.float32)}
        squares |= {i: np.full_like(f, 0.01) for i, f in enumerate(self.filters)}
        return squares | {"weights": np.full_like(self.weights, 0.01), "bias": np.float32(0.01)}

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, squares: dict, rng: np.random.Generator, batch: int = 64, rate: float = 0.05):
        """Trains all layers by AdaGrad, with one look at each text."""
        order = rng.permutation(len(texts))
        for first in range(0, len(order), batch):
            chosen = order[first : first + batch]
            self._step([texts[i] for i in chosen], labels[chosen], rate, squares)

    def layers(self, squares: dict) -> np.ndarray:
        """All numbers outside the table, and beside each its state of AdaGrad."""
        names = [*range(len(self.filters)), "weights", "bias"]
        values = [*self.filters, self.weights, self.bias]
        return np.stack([np.concatenate([np.ravel(v) for v in values]), np.concatenate([np.ravel(squares[n]) for n in names])], 1)

    def set_layers(self, numbers: np.ndarray, squares: dict) -> None:
        """Takes over what ``layers`` returned."""
        ends = np.cumsum([f.size for f in self.filters] + [self.weights.size])
        parts = np.split(numbers.astype(np.float32), ends)
        self.filters = [p[:, 0].reshape(f.shape) for p, f in zip(parts, self.filters, strict=False)]
        self.weights, self.bias = parts[-2][:, 0].copy(), parts[-1][0, 0]
        squares |= {i: parts[i][:, 1].reshape(f.shape) for i, f in enumerate(self.filters)}
        squares |= {"weights": parts[-2][:, 1].copy(), "bias": parts[-1][0, 1]}

    def _step(self, texts: list[np.ndarray], labels: np.ndarray, rate: float, squares: dict) -> None:
        sizes = np.array([len(t) for t in texts])
        rows, starts = self.rows(np.concatenate(texts), sizes)
        ends = np.append(starts[1:], len(rows))
        best, features = [], []
        for f in self.filters:
            answer = self.responses(rows, f)
            best.append(np.array([s + answer[s:e].argmax(0) for s, e in zip(starts, ends, strict=True)]))
            features.append(np.take_along_axis(answer, best[-1], 0))
        features = np.hstack(features)
        error = (1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30))) - labels).astype(np.float32) / len(texts)
        back = error[:, None] * self.weights
        moves = {"weights": features.T @ error + 1e-5 * self.weights, "bias": error.sum()}
        table_rows, table_moves = [], []
        for i, (f, place) in enumerate(zip(self.filters, best, strict=True)):
            own = back[:, i * f.shape[2] : (i + 1) * f.shape[2]]
            moves[i] = np.empty_like(f)
            for k in range(len(f)):
                at = rows[np.minimum(place + k, len(rows) - 1)]
                moves[i][k] = np.einsum("nfe,nf->ef", self.table[at], own)
                table_rows.append(at.ravel())
                table_moves.append((own[:, :, None] * f[k].T).reshape(-1, f.shape[1]))
        touched, back_to = np.unique(np.concatenate(table_rows), return_inverse=True)
        change = np.zeros((len(touched), self.table.shape[1]), np.float32)
        np.add.at(change, back_to, np.concatenate(table_moves))
        change[touched == self.buckets] = 0
        squares["table"][touched] += (change**2).mean(1)
        self.table[touched] -= rate * change / np.sqrt(squares["table"][touched])[:, None]
        for name, move in moves.items():
            squares[name] = squares[name] + move**2
            step = rate * move / np.sqrt(squares[name])
            if name == "weights":
                self.weights -= step
            elif name == "bias":
                self.bias -= step
            else:
                self.filters[name] -= step


def threshold(scores: np.ndarray, labels: np.ndarray, least: int = 20, counts: np.ndarray | None = None) -> float:
    """The middle of the gap where calling scores toxic from there on errs least; 0.5 with few examples of a kind.

    With ``counts``, each score and label stands for so many examples.
    """
    counts = np.ones(len(scores)) if counts is None else counts
    if (labels * counts).sum() < least or ((1 - labels) * counts).sum() < least:
        return 0.5
    order = np.argsort(-scores)
    scores, labels, counts = scores[order], labels[order], counts[order]
    errors = np.concatenate(([0], np.cumsum((1 - 2 * labels) * counts)))  # clean ones taken less toxic ones taken
    edges = np.concatenate(([1.0], scores, [0.0]))
    possible = np.flatnonzero(edges[:-1] > edges[1:])
    best = possible[errors[possible] == errors[possible].min()]
    cut = best[np.argmax(edges[best] - edges[best + 1])]
    return float(np.clip((edges[cut] + edges[cut + 1]) / 2, 0.05, 0.95))


def labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``lang``, ``label`` and hashed ``words`` of every labelled document outside the held-out fold.

    Copies of one text would count many times, and could stand on both sides of the
    calibration, so one of them stands for all. A fifth of the texts has ``tunes`` set.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out() & F.col("doc_id").isNotNull())
    known = broadcast_if_few(known.select("doc_id", F.col("toxic").alias("label")), 1_000_000)
    words = docs.select("doc_id", "lang", plain_words().alias("text"))
    texts = words.select("doc_id", "lang", F.xxhash64(F.trim("text")).alias("text"), F.length(F.trim("text")).alias("size")).join(known, "doc_id")
    one = F.max(F.struct("label", "lang", "doc_id")).alias("one")
    chosen = checkpointed(texts.groupBy("text", "size").agg(one).select("one.doc_id", "one.label", (F.pmod("text", F.lit(5)) == 0).alias("tunes")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = word_hashes(batch.column("text"))
            packed = [x.tobytes() for x in np.split(hashes.astype(np.uint32), np.cumsum(sizes)[:-1])]
            given = ["lang", "label", "tunes"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in given), pa.array(packed, pa.binary())], names=[*given, "words"])

    rows = words.join(broadcast_if_few(chosen, 1_000_000), "doc_id").select("lang", "label", "tunes", "text")
    return checkpointed(rows.mapInArrow(hashed, "lang string, label int, tunes boolean, words binary"))


def _portions(batches: Iterator[pa.RecordBatch], most_words: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    for batch in batches:
        for part in slices(batch, "words", most=4 * most_words):
            yield [np.frombuffer(w, np.uint32) for w in part.column("words").to_pylist()], part.column("label").to_numpy().astype(float)


def train(
    docs: DataFrame, labels: DataFrame, rounds: int = 6, most_words: int = 500_000, texts_per_task: int = 8000
) -> tuple[ConvolutionalClassifier, dict[str | None, float]]:
    """A classifier and each language's threshold, from all labelled documents outside the held-out fold.

    In each round, every task trains a copy of the network on about ``texts_per_task`` texts, at most
    ``most_words`` words of them at once unless a single text is longer. What the copies
    changed is averaged. The driver only holds the network.
    """
    model = ConvolutionalClassifier()
    examples = labelled_words(docs, labels)
    practice = examples.where("not tunes").select("label", "words")
    n, toxic = practice.agg(F.count("*"), F.sum("label")).first()
    if not n or not 0 < toxic < n:
        return model, {}
    practice = practice.coalesce(max(1, n // texts_per_task))
    buckets, size = model.table.shape[0] - 1, model.table.shape[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, buckets), np.int32)
        for texts, kinds in _portions(batches, most_words):
            for text, kind in zip(texts, kinds, strict=True):
                seen[int(kind)][np.unique(text % np.uint32(buckets))] += 1
        held = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (held, *seen[:, held])], names=["place", "clean", "toxic"])

    found = practice.mapInArrow(count, "place long, clean int, toxic int").groupBy("place").agg(F.sum("clean"), F.sum("toxic")).toArrow()
    seen = np.zeros((2, buckets), np.float32)
    seen[:, found[0].to_numpy()] = found[1].to_numpy(), found[2].to_numpy()
    squares = model.start(*seen, toxic / n)

    # Places below the table's length are its rows, those from there on all other numbers.
    columns = [f"v{i}" for i in range(size + 1)]
    context = docs.sparkSession.sparkContext
    for turn in range(rounds):
        shared = context.broadcast((model, squares))

        def practise(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            own, state = copy.deepcopy(shared.value)  # later tasks of this worker start from the same network
            rng = np.random.default_rng(turn)
            for texts, kinds in _portions(batches, most_words):
                own.learn(texts, kinds, state, rng)
            moved = np.flatnonzero(state["table"] != shared.value[1]["table"])
            layers = own.layers(state)
            values = np.zeros((len(moved) + len(layers), size + 1), np.float32)
            values[: len(moved), :size], values[: len(moved), size] = own.table[moved], state["table"][moved]
            values[len(moved) :, :2] = layers
            places = np.concatenate([moved, buckets + 1 + np.arange(len(layers))])
            yield pa.RecordBatch.from_arrays([pa.array(places), *(pa.array(v) for v in values.T.copy())], names=["place", *columns])

        copies = practice.mapInArrow(practise, "place long, " + ", ".join(f"{c} float" for c in columns))
        mean = copies.groupBy("place").agg(*(F.avg(c) for c in columns)).orderBy("place").toArrow()
        places, values = mean[0].to_numpy(), np.stack([mean[i + 1].to_numpy() for i in range(size + 1)], 1)
        rows = int(np.searchsorted(places, buckets + 1))
        model.table[places[:rows]], squares["table"][places[:rows]] = values[:rows, :size], values[:rows, size]
        model.set_layers(values[rows:, :2], squares)
        shared.destroy()
    return model, _thresholds(model, examples.where("tunes"), most_words)


def _thresholds(model: ConvolutionalClassifier, examples: DataFrame, most_words: int) -> dict[str | None, float]:
    """Each language's threshold, from how many of its examples have each score to four digits."""
    shared = examples.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "words", most=4 * most_words):
                texts = [np.frombuffer(w, np.uint32) for w in part.column("words").to_pylist()]
                scores = shared.value.scores(np.concatenate(texts), np.array([len(t) for t in texts]))
                yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("label"), pa.array(scores.round(4))], names=["lang", "label", "score"])

    scored = examples.select("lang", "label", "words").mapInArrow(score, "lang string, label int, score double")
    found = scored.groupBy(F.coalesce("lang", F.lit("")).alias("lang"), "label", "score").count().toPandas()
    shared.destroy()
    return {
        lang: threshold(rows["score"].to_numpy(), rows["label"].to_numpy(), counts=rows["count"].to_numpy()) for lang, rows in found.groupby("lang")
    }


def _scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row as ``given``, with its ``score`` and whether it is ``toxic``."""
    model, thresholds = train(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast((model, thresholds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier, cuts = shared.value
        for batch in batches:
            for part in slices(batch, "words", most=1_000_000):
                hashes, sizes = word_hashes(part.column("words"))
                scores = classifier.scores(hashes.astype(np.uint32), sizes)
                least = np.array([cuts.get(lang or "", 0.5) for lang in part.column("lang").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("given"), pa.array(scores), pa.array(scores >= least)], names=["given", "score", "toxic"]
                )

    schema = StructType([StructField("given", docs.schema), StructField("score", DoubleType()), StructField("toxic", BooleanType())])
    rows = docs.select(F.struct(*docs.columns).alias("given"), "lang", plain_words().alias("words"))
    return rows.mapInArrow(score, schema)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A toxicity score for every whole text, and whether it passes its language's threshold.

    Takes ``doc_id``, ``text`` and ``lang`` of documents, and ``doc_id`` and ``toxic`` (0 or 1)
    of labels. Returns ``doc_id``, ``held_out`` (training never saw its label), ``score`` from
    0 to 1, and ``toxic`` (the score reaches the threshold of ``lang``, 0.5 where too few
    labels tell); one row for each given row. Scores depend on the text alone. A null
    text counts as empty. Without labels of both kinds, scores are alike and low.
    """
    scored = _scored(docs.select("doc_id", "text", "lang"), labels)
    return scored.select("given.doc_id", held_out("given.doc_id").alias("held_out"), "score", "toxic")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that don't pass their language's threshold."""
    return _scored(docs, labels).where("not toxic").select("given.*")

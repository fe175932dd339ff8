"""Find secrets in texts: fixed patterns, and a character network for what they miss.

The network is a small convolution over the characters of a candidate and its surroundings,
written in numpy. It is trained on labelled findings; its scores are calibrated on findings
held back from training, and its threshold is the highest that keeps a given recall there.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.text import pieces

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: What the network looks at besides: long runs with a digit and a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")

RECALL = 0.98
BEFORE, AFTER, WIDTH, FILTERS = 20, 44, 5, 24
#: Windows along a candidate begin so far apart; the last one holds at least SHORTEST characters of it.
STEP, SHORTEST = 8, 16

_CODES = np.full(128, 1, np.int64)
for _code, _characters in enumerate(("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", " \t\n", "\"'`", ":=", "/", "+", "-", "_", ".,;", "<>()[]{}"), 2):
    _CODES[[ord(c) for c in _characters]] = _code
_PLAIN, _INSIDE = 16, 32  # kinds of characters; those inside the candidate count apart


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, leftmost and non-overlapping per kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def window(text: str, start: int, end: int) -> np.ndarray:
    """Codes of the characters from a little before a candidate on; 0 beyond the text."""
    codes = np.zeros(BEFORE + AFTER, np.int8)
    low = max(start - BEFORE, 0)
    shown = np.frombuffer(text[low : start + AFTER].encode("ascii", "replace"), np.uint8) & 127
    at = BEFORE - (start - low)
    codes[at : at + len(shown)] = _CODES[shown]
    codes[BEFORE : BEFORE + min(end - start, AFTER)] += _PLAIN
    return codes


def windows(text: str, start: int, end: int) -> np.ndarray:
    """Overlapping windows along a whole candidate and past its end; one if it shows both."""
    if end - start <= AFTER - WIDTH:
        return window(text, start, end)[None]
    n = (end - start - SHORTEST) // STEP + 1
    codes = np.zeros(BEFORE + (n - 1) * STEP + AFTER, np.int8)
    low = max(start - BEFORE, 0)
    shown = np.frombuffer(text[low : start - BEFORE + len(codes)].encode("ascii", "replace"), np.uint8) & 127
    at = BEFORE - (start - low)
    codes[at : at + len(shown)] = _CODES[shown]
    out = np.lib.stride_tricks.sliding_window_view(codes, BEFORE + AFTER)[::STEP].copy()
    left = end - start - STEP * np.arange(n)
    out[:, BEFORE:] += np.where(np.arange(AFTER) < left[:, None], _PLAIN, 0).astype(np.int8)
    return out


class Network:
    """Convolution, maximum over places and a logistic unit, with a calibrated threshold.

    A finding has one or more windows, and the one with the highest score counts.
    """

    def __init__(self, windows: list[np.ndarray], labels: np.ndarray, recall: float = RECALL, epochs: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed)
        order = draw.permutation(len(labels))
        held, used = order[: len(order) // 4], order[len(order) // 4 :]
        self.kernel = draw.normal(0, 0.2, (WIDTH * _INSIDE, FILTERS))
        self.bias, self.out, self.base = np.zeros(FILTERS), draw.normal(0, 0.2, FILTERS), np.zeros(1)
        self._train(windows, labels, used, epochs, draw)
        best = self.best([windows[i] for i in held])
        self.scale, self.shift = self._calibrate(self.logits(best), labels[held])
        secret = np.sort(self.scores(best[labels[held] == 1]))
        self.threshold = float(secret[int((1 - recall) * len(secret))])

    def _spread(self, windows: np.ndarray) -> np.ndarray:
        """Characters as ones in a row of zeros, WIDTH neighbours side by side."""
        one = np.eye(_INSIDE)[windows]
        one[windows == 0] = 0
        return np.concatenate([one[:, k : one.shape[1] - WIDTH + 1 + k] for k in range(WIDTH)], 2)

    def _pooled(self, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        made = spread @ self.kernel + self.bias
        at = made.argmax(1)
        return np.maximum(np.take_along_axis(made, at[:, None], 1)[:, 0], 0), at

    def _train(self, windows, labels, used, epochs, draw) -> None:
        weights = [self.kernel, self.bias, self.out, self.base]
        moment, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        long = [i for i in used if len(windows[i]) > 1]
        first, labels = np.stack([windows[i][0] for i in used]), labels[[*used, *long]]
        for _ in range(epochs):  # on first windows, and of several also on the best so far
            best = np.concatenate([first, self.best([windows[i] for i in long])]) if long else first
            for at in np.array_split(draw.permutation(len(best)), max(len(best) // 64, 1)):
                spread = self._spread(best[at])
                pooled, place = self._pooled(spread)
                error = (1 / (1 + np.exp(-(pooled @ self.out + self.base))) - labels[at]) / len(at)
                back = error[:, None] * self.out * (pooled > 0)
                seen = np.take_along_axis(spread, place[:, :, None], 1)
                slopes = [np.einsum("bfc,bf->cf", seen, back), back.sum(0), pooled.T @ error, error.sum(keepdims=True)]
                step += 1
                for w, m, s, g in zip(weights, moment, square, slopes):  # Adam
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    @staticmethod
    def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
        """Slope and shift that make held-back scores probabilities, by Newton steps."""
        x = np.stack([logits, np.ones_like(logits)], 1)
        w = np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            hessian = x.T @ (x * (p * (1 - p))[:, None]) + np.eye(2) * 0.1
            w -= np.linalg.solve(hessian, x.T @ (p - labels) + 0.1 * (w - [1.0, 0.0]))
        return float(w[0]), float(w[1])

    def logits(self, windows: np.ndarray) -> np.ndarray:
        parts = [self._pooled(self._spread(windows[i : i + 512]))[0] @ self.out + self.base for i in range(0, len(windows), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def best(self, windows: list[np.ndarray]) -> np.ndarray:
        """The window with the highest score of each finding."""
        every = np.concatenate(windows)
        n = np.array([len(w) for w in windows])
        begin = np.cumsum(n) - n
        score = np.zeros(len(every))
        several = np.repeat(n > 1, n)
        score[several] = self.logits(every[several])
        top = np.repeat(np.maximum.reduceat(score, begin), n) == score
        return every[np.flatnonzero(top)[np.searchsorted(np.flatnonzero(top), begin)]]

    def scores(self, windows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(windows) + self.shift, -30, 30)))


def example_findings(n: int = 6000, seed: int = 11) -> list[tuple[str, int, int, int]]:
    """(text, start, end, label) of made-up findings, half of them secrets.

    Secrets are random keys in common encodings; the others are things that look alike: long
    names, dated file names, UUIDs, paths, versions and markup of numbers and words.
    """
    draw = random.Random(seed)
    noise = lambda k: bytes(draw.getrandbits(8) for _ in range(k))
    syllables = "an ber con de en for ge ha in ka lo ment na or pre ra ser tion um ver was zu".split()
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 5)))
    number = lambda k: "".join(draw.choice("0123456789") for _ in range(k))
    secrets = [
        lambda: noise(draw.randint(9, 32)).hex(),
        lambda: base64.b64encode(noise(draw.randint(15, 45))).decode(),
        lambda: base64.urlsafe_b64encode(noise(draw.randint(15, 45))).decode().rstrip("="),
        lambda: "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(draw.randint(16, 32))),
        lambda: draw.choice(["ghp_", "sk_live_", "xoxb-", "glpat-"]) + noise(18).hex(),
    ]
    harmless = [
        lambda: f"{word()}-{word()}-{number(4)}-{number(2)}-{number(2)}",
        lambda: str(uuid.UUID(bytes=noise(16))),
        lambda: f"{word()}/{word()}/{word()}{number(2)}/{word()}",
        lambda: f"{word()}_{word()}_{word()}_v{number(1)}",
        lambda: word() + word() + word() + word() + number(draw.randint(1, 4)),
        lambda: f"{number(4)}-{number(2)}-{number(2)}T{number(6)}Z-{word()}",
        lambda: f"{word().title()}{word().title()}{word().title()}{word().title()}{number(1)}",
    ]
    lead = ["key ", "key: ", "auth=", "Bearer ", "", "", "(", '"', "id "]
    out = []
    while len(out) < n:
        label = len(out) % 2
        value = draw.choice(secrets if label else harmless)()
        before = " ".join(word() for _ in range(draw.randint(0, 6))) + " " + draw.choice(lead)
        text = before + value + draw.choice([" ", '" ', ") ", ". ", "\n"]) + word()
        if CANDIDATE.fullmatch(value):
            out.append((text, len(before), len(before) + len(value), label))
    return out


def trained(findings: list[tuple[str, int, int, int]], recall: float = RECALL) -> Network:
    """The network for labelled findings (text, start, end, 1 for a secret)."""
    return Network([windows(t, a, b) for t, a, b, _ in findings], np.array([x[3] for x in findings], float), recall)


def _uncovered(start: int, end: int, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """The candidate, or what sorted spans leave of it in pieces as long as a candidate."""
    for a, _, b in spans:
        if a < end and b > start:
            if a - start >= SHORTEST:
                yield start, a
            start = b
    if end - start >= SHORTEST:
        yield start, end


def find(texts: list[str], network: Network) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of all secrets in each text.

    The network judges each candidate, and of one that fixed patterns cover in part, the rest.
    """
    spans = [base_spans(t) for t in texts]
    asked, shown = [], []
    for i, text in enumerate(texts):
        for m in CANDIDATE.finditer(text):
            for start, end in _uncovered(m.start(), m.end(), spans[i]):
                asked.append((i, start, end))
                shown.append(windows(text, start, end))
    if asked:
        for (i, a, b), score in zip(asked, network.scores(network.best(shown))):
            if score >= network.threshold:
                spans[i].append((a, 3, b))
    return [sorted(s) for s in spans]


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def _in_parts(batches: Iterator[pa.RecordBatch], network: Network) -> Iterator[tuple]:
    for batch in batches:
        for part in pieces(batch, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            yield part, texts, find(texts, network)


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", findings: list | None = None, recall: float = RECALL
) -> DataFrame:
    """Secrets of every row: counts by fixed pattern, their digest, and all spans.

    ``spans`` lists kind:start:end in code points, end exclusive, by start and then kind;
    ``base_sha256`` is the SHA-256 of the same list without those of kind ``model``, which
    the network adds. Null and empty texts have none; repeated rows are each reported. The
    network learns from ``findings`` (see ``trained``), by default from made-up ones.
    """
    network = trained(findings or example_findings(), recall)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, spans in _in_parts(batches, network):
            base = [[s for s in one if s[1] < 3] for one in spans]
            counts = [pa.array([sum(s[1] == k for s in one) for one in base], pa.int64()) for k in range(3)]
            digests = pa.array([hashlib.sha256(_joined(one).encode()).hexdigest() for one in base], pa.string())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *counts, digests, pa.array([_joined(one) for one in spans], pa.string())],
                names=["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kinds = "id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return rows.mapInArrow(scan, kinds).withColumnRenamed("id", id_col)


def without_secrets(texts: list[str], network: Network, mask: str = "[secret]") -> list[str]:
    """The texts with every secret replaced; overlapping spans become one."""
    out = []
    for text, spans in zip(texts, find(texts, network)):
        kept, at = [], 0
        for start, _, end in spans:
            if start >= at:
                kept += [text[at:start], mask]
            at = max(at, end)
        out.append("".join(kept) + text[at:])
    return out


def mask_secrets(docs: DataFrame, text_col: str = "text", findings: list | None = None, recall: float = RECALL) -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by a mask.

    Null texts stay null. Other columns pass unchanged.
    """
    network = trained(findings or example_findings(), recall)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.names.index(text_col)
            for part in pieces(batch, text_col):
                texts = part.column(place).to_pylist()
                masked = without_secrets([t or "" for t in texts], network)
                kept = pa.array([None if t is None else m for t, m in zip(texts, masked)], part.schema.types[place])
                yield part.set_column(place, part.schema.field(place), kept)

    return docs.mapInArrow(clean, docs.schema)


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

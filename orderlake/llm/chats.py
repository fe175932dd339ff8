"""Format conversations as training windows with a loss mask, and read them back.

A window is one string. Turns are marked ``<|role|>text<|end|>``, a line end after each;
roles and texts are escaped, so no text can look like a mark, and unescaping gives the exact
text back. A loss mask lists the spans of the window to learn from. Each window begins with
the system turn, then repeats the latest turns before it as context, then brings new turns.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens of a whole window, marks included, and of the turns repeated as context.
BUDGET, HISTORY = 2048, 512

_TURN = re.compile(r"<\|((?:[^|\\]|\\.)*)\|>((?:[^<\\]|\\.)*)<\|end\|>", re.DOTALL)
_WINDOWS = "id long, window long, formatted string, turns array<struct<start: long, end: long, fresh: boolean>>, loss array<struct<start: long, end: long>>, tokens long"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\<").replace("|", "\\|").replace("[", "\\[")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def word_count(text: str) -> int:
    return len(text.split())


class BpeCount:
    """Token counts by a byte-pair vocabulary in a tokenizers JSON file, sent along with the job."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.vocabulary, self.loaded = file.read(), None

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "loaded": None}

    def __call__(self, text: str) -> int:
        if self.loaded is None:
            from tokenizers import Tokenizer

            self.loaded = Tokenizer.from_str(self.vocabulary)
            self.loaded.encode_special_tokens = True
        return len(self.loaded.encode(text, add_special_tokens=False).ids)


class _Chat:
    """The turns of one conversation as they come; keeps no more than a window holds."""

    def __init__(self, key, budget: int, history: int, count: Callable[[str], int]):
        self.key, self.budget, self.history, self.count = key, budget, history, count
        self.system: tuple | None = None
        self.repeated: list[tuple] = []
        self.fresh: list[tuple] = []
        self.used, self.number = 0, 0

    def add(self, role: str, text: str) -> Iterator[tuple]:
        mark, body = f"<|{escape(role)}|>", escape(text)
        one = f"{mark}{body}<|end|>\n"
        turn = (one, role == "assistant", len(mark), len(mark) + len(body), self.count(one))
        if not self.fresh and role == "system":
            self.system = turn
        elif self.fresh and self.used + turn[-1] > self.budget:
            yield self.window()
            self._repeat(self.budget - turn[-1])
        self.fresh.append(turn)
        self.used += turn[-1]

    def _repeat(self, room: int) -> None:
        """Begin a window with the system turn and the latest turns, as far as they fit."""
        begin = [self.system] if self.system and self.system[-1] <= room else []
        room = min(self.history, room - sum(t[-1] for t in begin))
        latest = []
        # running sums from the end show which latest turns fit
        for turn in reversed(self.repeated + self.fresh):
            if turn is self.system or turn[-1] > room:
                break
            room -= turn[-1]
            latest.append(turn)
        self.repeated, self.fresh = begin + latest[::-1], []
        self.used = sum(t[-1] for t in self.repeated)

    def window(self) -> tuple:
        out, at, turns, loss = [], 0, [], []
        for i, (one, learnt, start, end, _) in enumerate(self.repeated + self.fresh):
            fresh = i >= len(self.repeated)
            if fresh and learnt:
                loss.append({"start": at + start, "end": at + end})
            turns.append({"start": at, "end": at + len(one), "fresh": fresh})
            out.append(one)
            at += len(one)
        self.number += 1
        return self.key, self.number - 1, "".join(out), turns, loss, self.used


def _format(budget: int, history: int, count: Callable[[str], int]):
    schema = pa.schema([
        ("id", pa.int64()), ("window", pa.int64()), ("formatted", pa.string()),
        ("turns", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("fresh", pa.bool_())]))),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("tokens", pa.int64()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, ready, size = None, [], 0

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready), schema.types)], schema=schema)

        for batch in batches:
            for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text"))):
                made = []
                if chat is None or key != chat.key:
                    if chat:
                        made.append(chat.window())
                    chat = _Chat(key, budget, history, count)
                made += chat.add(role, text)
                ready += made
                size += sum(len(w[2]) for w in made)
                if size > 1 << 22:
                    yield out()
                    ready, size = [], 0
        if chat:
            ready.append(chat.window())
        if ready:
            yield out()

    return run


def chat_windows(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    budget: int = BUDGET,
    history: int = HISTORY,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """(id, window, formatted, turns, loss, tokens): conversations cut into training windows.

    Whole turns are taken in order while the window, with marks and repeated turns, fits the
    budget. Only a turn that is longer by itself exceeds it, in a window of its own. From the
    second window on, the system turn is repeated, then the latest turns before within
    ``history`` tokens; what doesn't fit beside the next new turn is left out, the system
    turn last. Only new assistant turns are in ``loss``, so each is learnt once. Spans are in
    characters of ``formatted``, end exclusive; ``turns`` says which turns are new.

    Tokens are counted with the vocabulary in ``tokenizer_file``, or else as words. Null
    texts and roles count as empty. Turns of one number follow by role and text, those without
    a number come last; repeated rows are turns of their own. Rows without an id form one conversation.

    Turns are sorted within partitions and streamed, so a conversation of any length takes
    the memory of one window.
    """
    count = BpeCount(tokenizer_file) if tokenizer_file else word_count
    rows = conversations.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    ordered = rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_last("turn"), "role", "text")
    return ordered.mapInArrow(_format(budget, history, count), _WINDOWS).withColumnRenamed("id", id_col)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each marked turn in a formatted string."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    done, now = [], None

    def close() -> None:
        key, n, turns, chars, loss, size = now
        done.append((key, n, turns.hexdigest(), chars, loss.hexdigest(), size))

    for batch in batches:
        for key, text, turns, loss in zip(*(batch.column(c).to_pylist() for c in ("id", "formatted", "turns", "loss"))):
            if now is None or now[0] != key:
                if now:
                    close()
                now = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for turn in turns:
                if turn["fresh"]:
                    ((role, said),) = read_turns(text[turn["start"] : turn["end"]])
                    now[1] += 1
                    now[2].update(f"{role}\n{said}\n".encode())
            for span in loss:
                learnt = unescape(text[span["start"] : span["end"]])
                now[3] += len(learnt)
                now[4].update(learnt.encode())
            now[5] += len(text)
    if now:
        close()
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    for at in range(0, len(done), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done[at : at + 10_000]), kinds)], names=names)


def read_back(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the windows of each conversation hold, read from the formatted strings alone.

    ``turns_sha256`` digests role, line end, text and line end of every new turn in order;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask, and
    ``formatted_chars`` the windows' whole length.
    """
    rows = windows.withColumnRenamed(id_col, "id").select("id", "window", "formatted", "turns", "loss")
    ordered = rows.repartition("id").sortWithinPartitions("id", "window")
    kinds = "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.mapInArrow(_digest, kinds).withColumnRenamed("id", id_col)


def default_tokenizer() -> str | None:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names, if there is one."""
    folder = os.environ.get("TOKENIZER_DIR")
    return os.path.join(folder, "byte_bpe_50k.json") if folder else None

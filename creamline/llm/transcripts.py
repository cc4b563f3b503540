"""Recover who speaks in transcripts and write their turns in one form.

The rows of a conversation are read in order of ``turn``, line by line. A hidden
Markov model has the speaker's role as its state. It sees the speaker marker of a
line (``User:``, ``[assistant]`` and the like, or the ``role`` column on the first
line of a row), its length, whether it asks, and whether it looks like a list or
code. Its probabilities are counts over all rows with a known role. Where roles are
missing it also learns from the texts themselves, by expectation-maximisation: the
model tells how likely each role is for each line, and these shares are counted for
the next model. It starts from how conversations usually go, so that it works
without any known role too. The most likely roles come from the Viterbi algorithm. Lines of one role inside a row make
a turn, written as ``<|role|>``, the text without its marker, and ``<|end|>``. A
marker that names another role than the one found is text, and stays.

Long conversations are read in blocks of :data:`BLOCK` rows, so none has to fit in one
task. A first pass sums each block up by how likely it leads from each role to each
other. These small tables are put together along the conversation, which tells every
block what its two ends have to fit. The roles are then those of the whole conversation.

Null texts count as empty and give an empty turn. Rows without a turn number come
first, rows with the same number in order of role and text. A row with a null
``conv_id`` is a conversation of its own. An unknown role is evidence of nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creamline.llm.storage import stored

BLOCK = 4096

ROLES = ["system", "user", "assistant"]

#: Names that stand for a role in speaker markers.
SPEAKERS = {
    "system": ["system", "instruction", "instructions", "context"],
    "user": ["user", "human", "customer", "client", "question", "q", "prompter"],
    "assistant": ["assistant", "ai", "bot", "agent", "model", "gpt", "answer", "a", "support"],
}
ROLE_OF = {name: role for role, names in SPEAKERS.items() for name in names}
_NAMES = sorted(ROLE_OF, key=len, reverse=True)
_WORDS = "|".join(name for name in _NAMES if len(name) > 1)

#: A name with a colon, or in a closed pair of brackets; both may be bold, quoted or a heading.
MARKER = re.compile(rf"\s*[*#>]{{0,4}}\s*(?:(?P<named>{'|'.join(_NAMES)})\s*\**\s*:|"
                    rf"(?:\[\s*(?P<square>{_WORDS})\s*\]|\(\s*(?P<round>{_WORDS})\s*\)|<\|\s*(?P<token>{_WORDS})\s*\|>|"
                    rf"<\s*(?P<angle>{_WORDS})\s*>)\**\s*:?)\**\s*", re.IGNORECASE)

#: How conversations usually go, in turns: what counts where few or no roles are known.
USUAL = {("user", "after start"): 3.0, ("system", "after start"): 1.0, ("user", "after system"): 3.0,
         ("assistant", "after user"): 10.0, ("user", "after assistant"): 10.0,
         ("user", "asks True"): 2.0, ("user", "asks False"): 2.0, ("assistant", "asks True"): 0.5, ("assistant", "asks False"): 4.0}

#: Times that roles are estimated and counted again where some are missing.
ESTIMATES = 5

EDGES = "conv_id long, block long, before array<double>, after array<double>"

TURNS = "conv_id long, turn long, part int, role string, rendered string"


def observed(line: str, known_role: str | None) -> tuple[tuple[str, ...], int, str | None]:
    """What the model sees of a line, the length of its marker, and the role that the marker names."""
    found = MARKER.match(line)
    named = ROLE_OF[found[found.lastgroup].lower()] if found else None
    marker = named or ROLE_OF.get((known_role or "").strip().lower(), "none")
    text = line[found.end():] if found else line
    shape = "code" if text.startswith(("    ", "\t", "```")) else "list" if re.match(r"\s*([-*•]|\d+[.)])\s", text) else "plain"
    return (f"marker {marker}", f"length {len(text).bit_length()}", f"asks {text.rstrip().endswith('?')}",
            f"shape {shape}"), found.end() if found else 0, named


def numbered(rows: DataFrame) -> DataFrame:
    """Different rows with the places ``first`` to ``last`` of their copies in the conversation, from 0.

    Rows are sorted over all tasks and counted in each; the counts of a
    conversation's earlier tasks are then added. Equal rows are one until then.
    """
    order = ["conv_id", "turn", "role", "text"]
    copies = rows.groupBy(*order).agg(F.count(F.lit(1)).alias("copies"))
    ordered = copies.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ends = before + np.cumsum(batch.column("copies").to_numpy())
            yield batch.append_column("end", pa.array(ends, pa.int64()))
            before = int(ends[-1]) if len(ends) else before

    placed = stored(ordered.mapInArrow(running, T.StructType([*ordered.schema, T.StructField("end", T.LongType())])), "numbered-rows")
    parts = placed.groupBy("conv_id", "part").agg(F.min(F.col("end") - F.col("copies")).alias("begin"), F.sum("copies").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = parts.select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("begin")).alias("shift"))
    last = F.col("end") + F.col("shift") - 1
    return (placed.join(shift, ["conv_id", "part"])
            .select(*order, (last - F.col("copies") + 1).alias("first"), last.alias("last")))


def in_blocks(conversations: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Rows with their place ``at`` and their ``block``, and the conversations of several blocks, if any.

    The last row of a block is in the next one too, without being its ``own``.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                "role", "text")
    zero = F.lit(0).cast("long")
    long = stored(rows.where("conv_id is not null").groupBy("conv_id").count().where(F.col("count") > BLOCK).select("conv_id"),
                  "long-conversations")
    whole = lambda some: some.select("*", F.lit(True).alias("own"), zero.alias("block"), zero.alias("at"))
    if long.isEmpty():
        return whole(rows), None
    pieces = numbered(rows.join(long, "conv_id", "left_semi")).withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("first") / BLOCK), F.floor((F.col("last") + 1) / BLOCK))))
    begin = F.greatest(F.col("first"), F.col("block") * BLOCK - 1)
    end = F.least(F.col("last"), (F.col("block") + 1) * BLOCK - 1)
    pieces = pieces.withColumn("at", F.explode(F.sequence(begin, end))).select(
        "conv_id", "turn", "role", "text", (F.col("at") >= F.col("block") * BLOCK).alias("own"), "block", "at")
    return whole(rows.join(long, "conv_id", "left_anti")).unionByName(pieces), long


def in_order(blocks: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """The rows of each block one after the other, with what ``edges`` tells of the rest of its conversation."""
    if edges is None:
        none = F.lit(None).cast("array<double>")
        blocks = blocks.select("*", none.alias("before"), none.alias("after"))
    else:
        blocks = blocks.join(edges, ["conv_id", "block"], "left")
    together = blocks.where("conv_id is not null").repartition("conv_id", "block")
    return blocks.where("conv_id is null").unionByName(
        together.sortWithinPartitions("conv_id", "block", "at", "turn", "role", "text"))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each block, which come sorted by conversation and block; one without a conversation comes alone."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["conv_id"] is None or (row["conv_id"], row["block"]) != (held[0]["conv_id"], held[0]["block"])):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def count_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each role has each observation and follows each role, in rows with a known role."""
    counts: Counter = Counter()
    for rows in _sequences(batches):
        last = "start"
        for row in rows:
            role = ROLE_OF.get((row["role"] or "").strip().lower())
            if role and row["own"]:
                counts[role, f"after {last}"] += 1
                for i, line in enumerate((row["text"] or "").split("\n")):
                    for seen in observed(line, row["role"] if i == 0 else None)[0][0 if i == 0 else 1:]:
                        counts[role, seen] += 1
            elif row["own"]:
                counts["unknown", "rows"] += 1
            last = role or "unknown"
    yield counted(counts)


def counted(counts: Counter) -> pa.RecordBatch:
    keys = list(counts)
    return pa.RecordBatch.from_arrays([pa.array([r for r, _ in keys], pa.string()), pa.array([s for _, s in keys], pa.string()),
                                      pa.array([counts[k] for k in keys], pa.float64())], names=["role", "seen", "n"])


def observed_lines(rows: list[dict]) -> list[tuple]:
    """(row, number in the row, line, may begin a turn, observations, length of the marker, role it names) of a block's own lines."""
    out = []
    for row in rows:
        for i, line in enumerate((row["text"] or "").split("\n") if row["own"] else []):
            seen, marker, named = observed(line, row["role"] if i == 0 else None)
            out.append((row, i, line, i == 0 or marker > 0, seen, marker, named))
    return out


class RoleModel:
    """Log probabilities of observations and of role changes."""

    def __init__(self, counts: dict[tuple[str, str], float]):
        counts = {k: counts.get(k, 0) + USUAL.get(k, 0) for k in counts.keys() | USUAL.keys()}
        seen = {s for _, s in counts}
        kind = lambda s: s.split()[0]
        sums = Counter()
        for (role, s), n in counts.items():
            sums[role, kind(s)] += n
        kinds = Counter(map(kind, seen))
        self.seen = {s: np.log([(counts.get((role, s), 0) + 0.5) / (sums[role, kind(s)] + 0.5 * kinds[kind(s)])
                                for role in ROLES]) for s in seen}
        for role in ROLES:  # a marker names its speaker, also where no row with a known role has one
            self.seen[f"marker {role}"] = np.log([0.98 if r == role else 0.01 for r in ROLES])
        after = np.array([[counts.get((b, f"after {a}"), 0) + 0.5 for b in ROLES] for a in ["start", *ROLES]])
        after = np.log(after / after.sum(axis=1, keepdims=True))
        self.start, self.new_turn = after[0], after[1:]
        self.same_turn = np.log(np.where(np.eye(len(ROLES), dtype=bool), 0.998, 0.001))

    def evidence(self, lines: list[tuple[bool, tuple[str, ...]]]) -> np.ndarray:
        """Log probability of what is seen of each line under each role."""
        none = np.zeros(len(ROLES))
        return np.array([sum((self.seen.get(s, none) for s in some), none) for _, some in lines])

    def passage(self, lines: list[tuple[bool, tuple[str, ...]]], join: np.ufunc, first: bool) -> np.ndarray:
        """Log weight of the paths from each role before a block to each role at its end.

        ``join`` takes several paths together: ``np.maximum`` for the best one,
        ``np.logaddexp`` for all. At the ``first`` block of a conversation nothing was before.
        """
        seen = self.evidence(lines)
        total = (np.tile(self.start, (len(ROLES), 1)) if first else self.new_turn) + seen[0]
        for (new_turn, _), here in zip(lines[1:], seen[1:]):
            total = join.reduce(total[:, :, None] + (self.new_turn if new_turn else self.same_turn), axis=1) + here
        return total

    def passages(self, join: np.ufunc) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Task function: one row with the :meth:`passage` of each block."""
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _sequences(batches):
                lines = [(new_turn, seen) for _, _, _, new_turn, seen, _, _ in observed_lines(rows)]
                if lines:
                    block = rows[0]["block"]
                    yield pa.RecordBatch.from_pylist([{"conv_id": rows[0]["conv_id"], "block": block,
                                                       "passage": self.passage(lines, join, block == 0).ravel().tolist()}])
        return scan

    def shares(self, lines: list[tuple[bool, tuple[str, ...]]], earlier: list[float] | None = None,
               later: list[float] | None = None) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """How likely each role is at each line, and each change of role at lines that may begin a turn.

        ``earlier`` and ``later``: log weights of the roles just before the lines and at
        their end by the rest of the conversation.
        """
        share = lambda x: x / x.sum()
        weights = lambda logs: share(np.exp(np.array(logs) - max(logs)))
        seen = self.evidence(lines)
        seen = np.exp(seen - seen.max(axis=1, keepdims=True))
        new, same = np.exp(self.new_turn), np.exp(self.same_turn)
        before, after = np.empty_like(seen), np.ones_like(seen)
        before[0] = (np.exp(self.start) if earlier is None else weights(earlier) @ new) * seen[0]
        if later is not None:
            after[-1] = weights(later)
        for i in range(1, len(lines)):
            before[i] = share(before[i - 1]) @ (new if lines[i][0] else same) * seen[i]
        for i in range(len(lines) - 1, 0, -1):
            after[i - 1] = share((new if lines[i][0] else same) @ (seen[i] * after[i]))
        changes = {i: share(before[i - 1][:, None] * new * (seen[i] * after[i])) for i in range(1, len(lines)) if lines[i][0]}
        if earlier is not None:
            changes[0] = share(weights(earlier)[:, None] * new * (seen[0] * after[0]))
        return np.array([share(x) for x in before * after]), changes

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The evidence of all rows, each line counted for every role by its share."""
        counts: Counter = Counter()
        for rows in _sequences(batches):
            lines = [(new_turn, seen) for _, _, _, new_turn, seen, _, _ in observed_lines(rows)]
            if not lines:
                continue
            shares, changes = self.shares(lines, rows[0]["before"], rows[0]["after"])
            for at, (_, seen) in enumerate(lines):
                for role, share in zip(ROLES, shares[at].tolist()):
                    for s in seen[1:]:
                        counts[role, s] += share
                    if at == 0 and rows[0]["before"] is None:
                        counts[role, "after start"] += share
                for last, some in zip(ROLES, changes[at].tolist() if at in changes else []):
                    for role, share in zip(ROLES, some):
                        counts[role, f"after {last}"] += share
        yield counted(counts)

    def roles(self, lines: list[tuple[bool, tuple[str, ...]]], earlier: list[float] | None = None,
              later: list[float] | None = None) -> list[str]:
        """The most likely role of each line; lines are (may begin a turn, observations).

        ``earlier`` and ``later``: log weights of the best paths before and after the lines.
        """
        seen, back = self.evidence(lines), []
        best = (self.start if earlier is None else (np.array(earlier)[:, None] + self.new_turn).max(axis=0)) + seen[0]
        for (new_turn, _), here in zip(lines[1:], seen[1:]):
            paths = best[:, None] + (self.new_turn if new_turn else self.same_turn)
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + here
        state = int((best if later is None else best + later).argmax())
        path = [state]
        for step in reversed(back):
            state = int(step[state])
            path.append(state)
        return [ROLES[s] for s in reversed(path)]


def joined_blocks(join: np.ufunc) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: what the earlier and the later blocks of a conversation say about the ends of each block.

    The passages of a conversation come together and in order, one small row for each block.
    """
    even = lambda logs: logs - logs.max()

    def edges(conv_id: int, tables: list[np.ndarray]) -> pa.RecordBatch:
        before, after = [None], [np.zeros(len(ROLES))]
        for table in tables[:-1]:
            last = before[-1]
            before.append(even(table[0] if last is None else join.reduce(last[:, None] + table, axis=0)))
        for table in reversed(tables[1:]):
            after.append(even(join.reduce(table + after[-1], axis=1)))
        lists = lambda values: pa.array([None if v is None else v.tolist() for v in values], pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array([conv_id] * len(tables), pa.int64()), pa.array(range(len(tables)), pa.int64()),
                                           lists(before), lists(reversed(after))], names=["conv_id", "block", "before", "after"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, tables = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if tables and row["conv_id"] != conv_id:
                    yield edges(conv_id, tables)
                    tables = []
                conv_id = row["conv_id"]
                tables.append(np.array(row["passage"]).reshape(len(ROLES), -1))
        if tables:
            yield edges(conv_id, tables)

    return scan


def canonical_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``part`` (from 0, turns inside a row), ``role`` and ``rendered`` text."""
    blocks, long = in_blocks(conversations)

    def read_with(model: RoleModel, join: np.ufunc) -> DataFrame:
        """The blocks in order, and what the model makes of the rest of their conversations."""
        if long is None:
            return in_order(blocks)
        passages = in_order(blocks.join(long, "conv_id", "left_semi")).mapInArrow(
            model.passages(join), "conv_id long, block long, passage array<double>")
        edges = passages.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(joined_blocks(join), EDGES)
        return in_order(blocks, stored(edges, "block-edges"))

    def counts(rows: DataFrame, scan: Callable) -> dict[tuple[str, str], float]:
        parts = rows.mapInArrow(scan, "role string, seen string, n double").groupBy("role", "seen").agg(F.sum("n").alias("n"))
        return {(r["role"], r["seen"]): r["n"] for r in parts.collect()}

    evidence = counts(in_order(blocks), count_evidence)
    unknown = evidence.pop(("unknown", "rows"), 0)
    model = RoleModel(evidence)
    for _ in range(ESTIMATES if unknown else 0):
        model = RoleModel(counts(read_with(model, np.logaddexp), model.count))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in TURNS.split(", ")]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string()]
        out: list[tuple] = []
        for rows in _sequences(batches):
            lines = observed_lines(rows)
            if not lines:
                continue
            roles = model.roles([(new_turn, seen) for _, _, _, new_turn, seen, _, _ in lines], rows[0]["before"], rows[0]["after"])
            turns: list[list] = []
            for (row, i, line, _, _, marker, named), role in zip(lines, roles):
                if i == 0 or role != turns[-1][2]:
                    turns.append([row, 0 if i == 0 else turns[-1][1] + 1, role, []])
                turns[-1][3].append(line[marker:] if named == role else line)
            out += [(row["conv_id"], row["turn"], part, role, f"<|{role}|>\n" + "\n".join(text).strip() + "\n<|end|>\n")
                    for row, part, role, text in turns]
            if len(out) >= 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return read_with(model, np.maximum).mapInArrow(render, TURNS)

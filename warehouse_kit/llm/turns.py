"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, with an answer to every question. The repair is the cheapest series of
edits that makes it so. While the turns are read in order, four states tell what may
come next, and each holds the least cost of getting there. Such cost vectors from both
ends meet in the middle, fix the state there, and leave two halves to solve alike, so
that memory grows with the turns and not with the choices.

Turns are sorted by conversation over many tasks. A conversation that spreads over
several tasks is joined by what each part costs between any two states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from warehouse_kit.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a turn that stays costs when its text breaks off.
TRUNCATED_COST = 1
#: Nothing read yet; after a system turn; after a question; after an answer.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Faults of a turn, of which the first that applies counts; the first two force a deletion.
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: A turn's code: three times the place of its role's initial here (3: any other), plus 0 sound, 1 truncated, 2 to delete.
INITIALS = "sua"
END = 12
WHITE_SPACE = " \t\n\x0b\f\r"


def _next(state: int) -> int:
    """The state after a turn of the role that is due."""
    return ASSISTANT if state == USER else USER


def _accept(state: int, initial: int) -> int | None:
    """The state after a turn that keeps its role, if it may come here."""
    if initial == 0:
        return SYSTEM if state == START else None
    return _next(state) if initial == _next(state) - 1 else None


def _moves(code: int) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits, and of those the first in ASCII order, for one turn between two states.

    Insertions go before the turn. The code ``END`` takes no turn, and leads to ``START``
    from where a conversation may end.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for state in STATES:
        now = state
        for inserted in range(3):
            before = inserted * COSTS[INSERT]
            if code == END:
                ways = [(START, 0, "")] if now in (START, ASSISTANT) else []
            else:
                initial, fault = divmod(code, 3)
                ways = [(now, COSTS[DELETE], DELETE)]
                if fault < 2:
                    extra = TRUNCATED_COST * fault
                    ways.append((_next(now), COSTS[REROLE] + extra, REROLE))
                    kept = _accept(now, initial)
                    if kept is not None:
                        ways.append((kept, COSTS[KEEP] + extra, KEEP))
            for after, cost, letter in ways:
                found = (before + cost, INSERT * inserted + letter)
                best[state, after] = min(best.get((state, after), found), found)
            now = _next(now)
    return best


MOVES = [[(a, b, *move) for (a, b), move in _moves(code).items()] for code in range(END + 1)]
#: (cost, order) by state. The order is that of the edits so far, in ASCII; edits up to a turn never begin one another.
Vector = dict[int, tuple[int, int]]


def _ranked(best: dict[int, tuple]) -> Vector:
    order = {edits: i for i, edits in enumerate(sorted(way[1:] for way in best.values()))}
    return {state: (way[0], order[way[1:]]) for state, way in best.items()}


def forward(codes: bytes, vector: Vector) -> Vector:
    """Costs and order of every state after the turns, from those before."""
    for code in codes:
        best: dict[int, tuple] = {}
        for a, b, cost, edits in MOVES[code]:
            if a in vector:
                way = (vector[a][0] + cost, vector[a][1], edits)
                if b not in best or way < best[b]:
                    best[b] = way
        vector = _ranked(best)
    return vector


def backward(codes: bytes, last: int) -> dict[int, int]:
    """Cost from every state before the turns to the last one."""
    costs = {last: 0}
    for code in reversed(codes):
        before: dict[int, int] = {}
        for a, b, cost, _ in MOVES[code]:
            if b in costs:
                before[a] = min(before.get(a, cost + costs[b]), cost + costs[b])
        costs = before
    return costs


def _solve(codes: bytes, first: int, last: int) -> list[str]:
    """The edits of each turn on the cheapest way between two states."""
    if len(codes) == 1:
        return [next(edits for a, b, _, edits in MOVES[codes[0]] if (a, b) == (first, last))]
    middle = len(codes) // 2
    there, back = forward(codes[:middle], {first: (0, 0)}), backward(codes[middle:], last)
    crossing = min((there[s][0] + back[s], there[s][1], s) for s in there if s in back)[2]
    return _solve(codes[:middle], first, crossing) + _solve(codes[middle:], crossing, last)


@lru_cache(maxsize=1 << 14)
def _solve_short(codes: bytes, first: int, last: int) -> list[list[tuple[str, str | None]]]:
    return _with_roles(codes, first, last)


def _with_roles(codes: bytes, first: int, last: int) -> list[list[tuple[str, str | None]]]:
    """For each turn its edits, each with the role that it gives (NULL: none, or the turn's own)."""
    out, state = [], first
    for code, letters in zip(codes, _solve(codes, first, last)):
        steps = []
        for letter in letters:
            if letter in (INSERT, REROLE):
                state = _next(state)
                steps.append((letter, ROLES[state]))
            else:
                state = _accept(state, code // 3) if letter == KEEP else state
                steps.append((letter, None))
        out.append(steps)
    return out


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, int, bytes, bool]]:
    """(conversation, first row, codes, whether it may go on in another task) of turns that come sorted."""
    held: tuple | None = None
    opens = True
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("conversation", "row", "code")))
        for conversation, row, code in rows:
            if held and row == held[1] + len(held[2]) and conversation == held[0]:
                held[2].append(code)
                continue
            if held:
                same_task = row >> 33 == held[1] >> 33
                yield held[0], held[1], bytes(held[2]), opens or not same_task
                opens = not same_task
            held = (conversation, row, bytearray([code]))
    if held:
        yield held[0], held[1], bytes(held[2]), True


def _crossings(parts: list) -> dict[int, tuple[int, int | None]]:
    """States before and after each part of a conversation, by the part's first row; None after the last one."""
    out: dict[int, tuple[int, int | None]] = {}
    for _, group in groupby(sorted(parts, key=lambda p: p.row), key=lambda p: p.conversation):
        own, vector, origins = list(group), {START: (0, 0)}, []
        for part in own:
            best, origin = {}, {}
            for a, b, cost, order in part.ways:
                if a in vector:
                    way = (vector[a][0] + cost, vector[a][1], order)
                    if b not in best or way < best[b]:
                        best[b], origin[b] = way, a
            vector = _ranked(best)
            origins.append(origin)
        state = min((vector[a][0] + cost, vector[a][1], a) for a, _, cost, _ in MOVES[END] if a in vector)[2]
        after = None
        for part, origin in zip(reversed(own), reversed(origins)):
            out[part.row] = (origin[state], after)
            state = after = origin[state]
    return out


def repair_conversations(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every edit of the cheapest repair of every conversation, in order.

    Turns are ordered by ``turn`` (NULL first), then role and text. Blank turns and those whose role
    and text came before are deleted; a turn whose text does not end with ``.``, ``!`` or ``?`` costs
    more to keep. Of equally cheap repairs, the one whose edits come first in ASCII order is taken.

    Returns ``conversation``, ``row`` and ``step`` (the order), ``turn``, ``edit`` (K keep, R change role, D delete,
    I insert), ``role`` and ``text`` as repaired, ``old_role``, ``fault`` and ``cost``. Inserted turns have
    an empty text and NULL for what only given turns have. Rows with edit D are not part of the repaired
    conversation. NULL is a role or text of its own, and a conversation of its own.
    """
    rows = df.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    order = ["conversation", "turn", "role", "text", "given"]
    rows = rows.withColumn("given", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.drop("given").withColumn("row", F.monotonically_increasing_id()))

    said = F.unhex(F.sha2(F.to_json(F.struct("role", "text")), 256)).alias("said")
    slim = rows.select("conversation", "row", "role", said, F.rtrim("text", F.lit(WHITE_SPACE)).alias("trimmed"))
    slim = slim.select("conversation", "row", F.substring("role", 1, 1).alias("initial"), "said", F.substring("trimmed", -1, 1).alias("last"))
    repeated = slim.groupBy("conversation", "said").agg(F.min("row").alias("first"), F.count("row").alias("n")).where("n > 1")
    repeated = repeated.select(F.col("conversation").alias("c"), F.col("said").alias("s"), "first")
    again = F.col("conversation").eqNullSafe(F.col("c")) & (F.col("said") == F.col("s"))
    fault = (
        F.when(F.coalesce("last", F.lit("")) == "", BLANK)
        .when(F.col("row") > F.col("first"), DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), TRUNCATED)
    )
    place = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    level = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == TRUNCATED, 1).otherwise(2)
    judged = slim.join(repeated, again, "left").select("conversation", "row", fault.alias("fault"), place.alias("place"))
    judged = stored(judged.select("conversation", "row", "fault", (3 * F.col("place") + level).cast("int").alias("code")))
    # The rows that one task sorted share the upper bits.
    sorted_again = judged.select("conversation", "row", "code").repartition(F.shiftright("row", 33)).sortWithinPartitions("row")

    kind = judged.schema["conversation"].dataType
    way = pa.struct([(c, pa.int64()) for c in "abco"])
    weighed = pa.schema([("conversation", to_arrow_type(kind)), ("row", pa.int64()), ("ways", pa.list_(way))])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, row, codes, open_ in _parts(batches):
            if open_:
                ways = [(a, b, *way) for a in STATES for b, way in forward(codes, {a: (0, 0)}).items()]
                yield pa.RecordBatch.from_pylist([{"conversation": name, "row": row, "ways": [dict(zip("abco", w)) for w in ways]}], schema=weighed)

    # At most the first and the last conversation of each task.
    crossings = _crossings(sorted_again.mapInArrow(
        weigh, f"conversation {kind.simpleString()}, row bigint, ways array<struct<a:bigint,b:bigint,c:bigint,o:bigint>>"
    ).collect())

    steps_type = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string())]))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, row, codes, _ in _parts(batches):
            first, last = crossings.get(row, (START, None))
            if last is None:
                codes, last = codes + bytes([END]), START
            steps = (_solve_short if len(codes) <= 64 else _with_roles)(codes, first, last)
            if codes[-1] == END:
                steps = [*steps[:-2], steps[-2] + steps[-1]]
            named = [[{"edit": e, "role": r} for e, r in turn_steps] for turn_steps in steps]
            yield pa.RecordBatch.from_arrays([pa.array(range(row, row + len(steps))), pa.array(named, steps_type)], ["row", "steps"])

    edits = sorted_again.mapInArrow(edit, "row bigint, steps array<struct<edit:string,role:string>>")
    made = rows.join(judged.select("row", "fault"), "row").join(edits, "row").select("*", F.posexplode("steps").alias("step", "done"))
    inserted = F.col("done.edit") == INSERT
    price = F.create_map(*[F.lit(x) for pair in COSTS.items() for x in pair])[F.col("done.edit")]
    kept_broken = (F.col("fault") == TRUNCATED) & F.col("done.edit").isin(KEEP, REROLE)
    given = {c: F.when(~inserted, F.col(c)) for c in ("turn", "role", "fault")}
    return made.select(
        "conversation", "row", "step", given["turn"].alias("turn"), F.col("done.edit").alias("edit"),
        F.coalesce("done.role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        given["role"].alias("old_role"), given["fault"].alias("fault"),
        (price + F.when(kept_broken, TRUNCATED_COST).otherwise(0)).cast("bigint").alias("cost"),
    )


class _Report:
    """What is told of one conversation, gathered turn by turn."""

    def __init__(self, conversation: object):
        self.row = dict.fromkeys(["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"], 0) | {"conversation": conversation}
        self.audit: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True
        self.initial: str | None = None
        self.turn: int | None = None

    def add(self, turn: int | None, edit: str, role: str | None, text: str | None, old_role: str | None, fault: str | None, cost: int) -> None:
        self.audit.append(edit)
        self.row["cost"] += cost
        if edit != INSERT:
            if fault:
                self.row[fault] += 1
            if turn is not None:
                self.row["gaps"] += 0 if self.turn is None else max(turn - self.turn - 1, 0)
                self.turn = turn
            initial = (old_role or "")[:1]
            self.row["illegal"] += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
        if edit != DELETE:
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def finished(self) -> dict:
        return self.row | {"audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_conversations`` returned edits of.

    ``gaps`` counts whole turn numbers that are missing between the first and the last, ``illegal`` the given neighbours
    whose roles may not follow each other, and ``repaired_sha256`` is the digest of the repaired turns as
    ``role:text``, one below the other. A digest is made in order, so one task reads a conversation; it holds no text.
    """
    columns = ["turn", "edit", "role", "text", "old_role", "fault", "cost"]
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    schema = StructType([repaired.schema["conversation"]])
    for name in counts:
        schema.add(name, "long")
    schema.add("audit", "string").add("repaired_sha256", "string")
    arrow = to_arrow_schema(schema)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Report | None = None
        for batch in batches:
            done = []
            values = zip(*(batch.column(c).to_pylist() for c in ["conversation", *columns]))
            for conversation, *told in values:
                if now is None or now.row["conversation"] != conversation:
                    done += [now.finished()] if now else []
                    now = _Report(conversation)
                now.add(*told)
            yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if now:
            yield pa.RecordBatch.from_pylist([now.finished()], schema=arrow)

    ordered = repaired.repartition("conversation").sortWithinPartitions("conversation", "row", "step")
    return ordered.select("conversation", *columns).mapInArrow(report, schema)

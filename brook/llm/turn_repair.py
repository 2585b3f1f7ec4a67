"""Repair of conversation structure by the cheapest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Rows are kept (K), given the other role (R) or deleted (D), and
turns without text are inserted (I). The cheapest edits are the best path through a
small automaton, found by the Viterbi algorithm. Its survivors, the best paths to each
state, hang in a tree of back pointers with reference counts. Once all of them share an
ancestor, the edits up to it are final and leave the tree, so it holds only what is
undecided. Of equally cheap paths the one whose string of edits sorts first survives.

A conversation is worked on in parts of consecutive turns, so a huge one is spread over
many tasks. What a part costs from every state to every other is a small matrix, and
only these matrices come together to choose the states between the parts.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# From any state, what may follow another can be had for this much more: two turns inserted, or one and a system turn deleted.
_SPREAD = max(2 * INSERT, INSERT + DELETE)
# Turns that a conversation ending in each state still lacks.
_LACKS = (0, 2, 1, 0)
_NEXT = (USER, USER, ASSISTANT, USER)
_BEFORE_ALL = -(1 << 63)

_EDIT = T.StructType([T.StructField("edit", T.StringType()), T.StructField("role", T.StringType()), T.StructField("row", T.IntegerType())])
_LINK = T.StructType([T.StructField(name, T.LongType()) for name in ("part", "entry", "exit")])


@lru_cache(maxsize=1024)
def _moves(state: int, kind: str) -> list[tuple[int, str, int]]:
    """Every way to take in a row, with up to two turns inserted before it: (cost, edits, next state)."""
    cut, found = TRUNCATED * kind.isupper(), []
    for inserted in range(3):
        cost, before = INSERT * inserted, "I" * inserted
        found.append((cost + DELETE, before + "D", state))
        if kind != "-":
            found.append((cost + cut + REROLE, before + "R", _NEXT[state]))
            if kind.lower() == "xsua"[_NEXT[state]] or (kind.lower() == "s" and state == START):
                found.append((cost + cut, before + "K", SYSTEM if kind.lower() == "s" else _NEXT[state]))
        state = _NEXT[state]
    return found


class Survivors:
    """The cheapest edits from one state to every state, row by row.

    ``best`` maps a state to (cost, place of its edits in string order, tree node). A
    node is [parent, edits of its row, references].
    """

    def __init__(self, entry: int):
        self.root: list = [None, "", 0]
        self.best = {entry: (0, 0, self.root)}
        self.final: list[str] = []

    def take(self, kind: str) -> None:
        """Take in a row of this kind: its role's initial, upper-case if truncated, or ``-`` if it has to go."""
        reached: dict[int, tuple] = {}
        for state, (cost, place, node) in self.best.items():
            for more, edits, after in _moves(state, kind):
                # Up to a row no path is the beginning of another, so the earlier edits decide unless they are the same.
                path = (cost + more, place, edits, node)
                if after not in reached or path[:3] < reached[after][:3]:
                    reached[after] = path
        before = [node for _, _, node in self.best.values()]
        limit = min(path[0] for path in reached.values()) + _SPREAD
        reached = {state: path for state, path in reached.items() if path[0] <= limit}
        self.best = {}
        for place, (state, (cost, _, edits, node)) in enumerate(sorted(reached.items(), key=lambda item: item[1][1:3])):
            node[2] += 1
            self.best[state] = (cost, place, [node, edits, 0])
        for node in before:
            while not node[2] and node[0]:
                node = node[0]
                node[2] -= 1
        if self.root[2] == 1:
            self._settle()

    def _path(self, node: list) -> list[list]:
        """The nodes from below the root down to this one."""
        path = []
        while node is not self.root:
            path.append(node)
            node = node[0]
        return path[::-1]

    def _settle(self) -> None:
        """Move the root down to the last node that all survivors share; the edits up to it are final."""
        for node in self._path(next(iter(self.best.values()))[2]):
            if self.root[2] != 1:
                break
            self.final.append(node[1])
            node[0], self.root = None, node

    def edits(self, state: int) -> str:
        return "".join(self.final + [node[1] for node in self._path(self.best[state][2])])


def _survivors(kinds: str, entry: int) -> Survivors:
    found = Survivors(entry)
    for kind in kinds:
        found.take(kind)
    return found


@lru_cache(maxsize=4096)
def _matrix(kinds: str) -> list[int]:
    """Cost and place of the edits from every state to every state, row after row; -1 where there is no way."""
    ways = [_survivors(kinds, entry).best.get for entry in STATES]
    return [n for way in ways for state in STATES for n in way(state, (-1, -1))[:2]]


def _join(parts: list[tuple[int, list[int]]]) -> list[dict]:
    """The states in which the cheapest edits enter and leave each of a conversation's parts, in order."""
    best, back = {START: (0, 0)}, []
    for _, matrix in parts:
        reached: dict[int, tuple] = {}
        for entry, (cost, place) in best.items():
            for state in STATES:
                more, inner = matrix[8 * entry + 2 * state:][:2]
                if more >= 0:
                    reached[state] = min(reached.get(state, (1 << 62,)), (cost + more, place, inner, entry))
        ranked = sorted(reached, key=lambda state: reached[state][1:3])
        best = {state: (reached[state][0], place) for place, state in enumerate(ranked)}
        back.append({state: reached[state][3] for state in reached})
    state = min(best, key=lambda state: (best[state][0] + INSERT * _LACKS[state], best[state][1]))
    links = []
    for (part, _), entries in zip(reversed(parts), reversed(back)):
        links.append({"part": part, "entry": entries[state], "exit": state})
        state = entries[state]
    return links


@lru_cache(maxsize=4096)
def _edits(kinds: str, entry: int, leave: int, last: bool) -> list[dict]:
    """The cheapest edits of a part: each with the initial of its turn's role and the row it is about."""
    edits, state, row = _survivors(kinds, entry).edits(leave), entry, 0
    found = []
    for edit in edits + "I" * (_LACKS[leave] if last else 0):
        role = None
        if edit != "D":
            state = SYSTEM if edit == "K" and kinds[row].lower() == "s" else _NEXT[state]
            role = "xsua"[state]
        row += edit != "I"
        found.append({"edit": edit, "role": role, "row": None if edit == "I" else row - 1})
    return found


@F.pandas_udf(T.ArrayType(T.LongType()))
def _matrices(kinds: pd.Series) -> pd.Series:
    return kinds.map(_matrix)


@F.pandas_udf(T.ArrayType(_LINK))
def _links(parts: pd.Series) -> pd.Series:
    return parts.map(lambda found: _join([(part["part"], list(part["matrix"])) for part in found]))


@F.pandas_udf(T.ArrayType(_EDIT))
def _part_edits(kinds: pd.Series, entry: pd.Series, leave: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([_edits(*part) for part in zip(kinds, entry, leave, last)])


def _fault(repeated: Column, text: Column) -> Column:
    """The first fault of a row: blank, duplicate or truncated; null if it has none."""
    end = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(end == "", "blank").when(repeated, "duplicate").when(~end.isin(".", "!", "?"), "truncated")


def repair(rows: DataFrame, part_turns: int = 4096) -> DataFrame:
    """Repair the conversations of (conv_id, turn, role, text) rows.

    Rows are taken by turn, null ones first, then by role and text. A row is blank if
    its text has only white space, a duplicate if an earlier one has its role and text,
    and truncated if its text doesn't end in ``.``, ``!`` or ``?``. Blank rows and
    duplicates have to go. Keeping costs nothing, a new role or an inserted turn 2, a
    deletion 3, and a truncated row that stays 1 more.

    Returns a row for each ``part_turns`` turns of a conversation: conv_id, part (its
    number; conversations may skip some), ``rows`` (turn, role, text, fault) and
    ``edits`` (edit, role, text; deleted rows as they were). Null roles and texts count
    as empty, null conversation ids as one conversation. Other columns are left out.
    """
    given = rows.select(
        F.struct("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("message", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    first = given.groupBy("conv", "message").agg(F.min(F.struct("turn")).alias("first"))
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(_BEFORE_ALL)).cast("long")
    row = F.struct("turn", "role", "text", (F.col("first") < F.struct("turn")).alias("again"), "message")
    parts = given.join(first, ["conv", "message"]).groupBy("conv", part.alias("part")).agg(F.sort_array(F.collect_list(row)).alias("given"))
    same = lambda x, i: (i > 0) & (F.get("given", i - 1)["message"] == x["message"]) & F.get("given", i - 1)["turn"].eqNullSafe(x["turn"])
    parts = parts.withColumn("rows", F.transform("given", lambda x, i: F.struct(
        x["turn"].alias("turn"), x["role"].alias("role"), x["text"].alias("text"),
        _fault(x["again"] | same(x, i), x["text"]).alias("fault"))))
    initial = lambda x: F.regexp_extract(x["role"], "^[sua]", 0)
    kind = lambda x: F.when(x["fault"].isin("blank", "duplicate"), "-").otherwise(F.when(
        x["fault"] == "truncated", F.upper(F.rpad(initial(x), 1, "x"))).otherwise(F.rpad(initial(x), 1, "x")))
    parts = parts.select("conv", "part", "rows", F.array_join(F.transform("rows", kind), "").alias("kinds"))
    matrices = parts.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("part", _matrices("kinds").alias("matrix")))).alias("parts"))
    links = matrices.select("conv", F.array_max("parts.part").alias("last"), F.inline(_links("parts")))
    edits = _part_edits("kinds", "entry", "exit", F.col("part") == F.col("last"))
    names = F.create_map(*[F.lit(x) for pair in (("u", "user"), ("a", "assistant")) for x in pair])
    about = lambda e: F.get("rows", e["row"])
    return parts.join(links, ["conv", "part"]).withColumn("found", edits).select(
        "conv.conv_id", "part", "rows", F.transform("found", lambda e: F.struct(
            e["edit"].alias("edit"),
            F.when(e["edit"].isin("K", "D"), about(e)["role"]).otherwise(names[e["role"]]).alias("role"),
            F.coalesce(about(e)["text"], F.lit("")).alias("text"),
        )).alias("edits"))


def summary(parts: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``'s result.

    Returns conv_id, gaps (turn numbers missing between the first and the last), the
    number of rows by fault (blank, duplicate, truncated), illegal (neighbouring rows
    other than system and user, or user and assistant in turn), cost, audit (the edits)
    and repaired (lines of ``role:text``).
    """
    faulty = lambda fault: F.size(F.filter("rows", lambda x: x["fault"] == fault))
    initials = F.transform("rows", lambda x: F.substring(x["role"], 1, 1))
    turns = F.array_distinct(F.filter("rows.turn", lambda turn: turn.isNotNull()))
    stays = F.filter("edits", lambda e: e["edit"] != "D")
    text = F.when(F.size(stays) > 0, F.array_join(F.transform(stays, lambda e: F.concat_ws(":", e["role"], e["text"])), "\n"))
    audit = F.array_join("edits.edit", "")
    count = lambda letter: F.length("audit") - F.length(F.replace("audit", F.lit(letter), F.lit("")))
    told = parts.select(
        F.struct("conv_id").alias("conv"), "part", *[faulty(name).alias(name) for name in ("blank", "duplicate", "truncated")],
        initials.alias("initials"), F.array_min(turns).alias("low"), F.array_max(turns).alias("high"), F.size(turns).alias("turns"),
        audit.alias("audit"), text.alias("text"),
        # Truncated rows that stay: an edit that isn't an insertion belongs to the next row.
        F.size(F.filter(F.arrays_zip(F.filter("edits", lambda e: e["edit"] != "I").alias("e"), F.col("rows").alias("r")),
                        lambda x: (x["e"]["edit"] != "D") & (x["r"]["fault"] == "truncated"))).alias("cut"),
    )
    ordered = lambda name: F.transform(F.sort_array(F.collect_list(F.struct("part", name))), lambda x: x[name])
    joined = told.groupBy("conv").agg(
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "turns", "cut")], F.min("low").alias("low"),
        F.max("high").alias("high"), F.flatten(ordered("initials")).alias("initials"), F.array_join(ordered("audit"), "").alias("audit"),
        F.array_join(ordered("text"), "\n").alias("repaired"),
    )
    pairs = F.zip_with("initials", F.slice("initials", F.lit(2), F.size("initials")), lambda a, b: F.concat(a, b))
    return joined.select(
        "conv.conv_id", F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).alias("illegal"),
        (REROLE * count("R") + DELETE * count("D") + INSERT * count("I") + TRUNCATED * F.col("cut")).alias("cost"), "audit", "repaired",
    )

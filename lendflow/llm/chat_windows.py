r"""Conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens cut a conversation between turns. Every window repeats the system turn and the last
turns before it, as far as they fit into `history` tokens; only the new assistant turns count for the loss, so each is
trained on once. A turn larger than half of what a window can take has a window of its own and is never cut. No window
of several turns has more than `budget` tokens: a system turn of over half the budget is not repeated, and a turn that
leaves no room for repeated ones stands without them.

A turn reads `<|role|>\n text <|end|>\n`. Control strings of this and other common templates get a backslash after their
first character where a text holds them, and a backslash is doubled, so any text can be read back.

Turns are ordered by turn, role and text; repeated rows stay repeated. A null role or text is empty; rows without a
conv_id are one conversation. An empty table has no windows. However long a conversation is, it spreads over all tasks:
totals of ranges of turns give the prefix sums, and these cut it into sections that are formatted apart.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from lendflow.session import stored

BUDGET, HISTORY = 2048, 256
#: Tokens of a conversation that are formatted in one place.
SECTION = 1_000_000
_END = "<|end|>\n"
_TURN = re.compile(r"<\|((?:[^|\\]|\\.)*)\|>\n(.*?)<\|end\|>\n", re.S)
_READ = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: Column) -> Column:
    text = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(text, r"(<)(?=\||/?s>|</?SYS>>)|(\[)(?=/?INST\])", r"$1$2\\")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def _placed(turns: DataFrame, count_tokens: Callable[[Column], Column]) -> DataFrame:
    """Each turn as formatted (head, body), with its place in the conversation, the tokens before it (start) and up to
    its end (stop), and the number of system turns so far."""
    order = ["turn", "role", "text"]
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = plain.repartitionByRange("conv_id", *order, F.rand(1)).withColumn("range", F.spark_partition_id())
    head = F.concat(F.lit("<|"), F.regexp_replace("role", r"([\\|])", r"\\$1"), F.lit("|>\n"))
    parts = dealt.withColumns({"head": head, "body": escape(F.col("text")), "system": (F.col("role") == "system").cast("int")})
    parts = stored(parts.withColumn("tokens", count_tokens(F.concat("head", "body", F.lit(_END))).cast("bigint")), "ranges-of-turns")

    sums = {"place": F.lit(1), "stop": F.col("tokens"), "systems": F.col("system")}
    totals = parts.groupBy("conv_id", "range").agg(*(F.sum(c).alias(n) for n, c in sums.items()))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(F.col("conv_id").alias("conv"), F.col("range").alias("part"), *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in sums))
    so_far = Window.partitionBy("conv_id", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = parts.withColumns({n: F.sum(c).over(so_far) for n, c in sums.items()})
    counted = counted.join(before, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("range") == F.col("part")))
    counted = counted.withColumns({n: F.col(n) + F.col(f"{n}_before") for n in sums})
    return counted.select("conv_id", "place", (F.col("stop") - F.col("tokens")).alias("start"), "stop", "tokens", "role", "systems", "head", "body")


def format_windows(turns: DataFrame, count_tokens: Callable[[Column], Column], budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of `turns` (conv_id, turn, role, text): conv_id, window (the place of its first new turn, from 1), text,
    loss (character ranges start, end), repeated (how many turns at the start are repeated) and tokens.

    `count_tokens` gives the number of tokens of a text column; a window's tokens are those of its turns, added up.
    """
    placed = _placed(turns, count_tokens).withColumns({"section": F.floor(F.col("start") / SECTION), "new": F.lit(True)})
    placed = placed.withColumn("system", (F.col("role") == "system") & (F.col("systems") == 1) & (F.col("tokens") <= budget // 2))

    # Later sections of a conversation get a copy of its system turn.
    sections = placed.select(F.col("conv_id").alias("conv"), F.col("section").alias("later")).where("later > 0").distinct()
    copies = placed.where("system").join(sections, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("later") > F.col("section")))
    copies = copies.withColumns({"section": F.col("later"), "new": F.lit(False)}).select(*placed.columns)

    whole = Window.partitionBy("conv_id", "section")
    room = F.greatest(F.lit(budget - history) - F.coalesce(F.max(F.when(F.col("system"), F.col("tokens"))).over(whole), F.lit(0)), F.lit(2))
    sized = placed.unionByName(copies).withColumn("half", F.floor(room / 2)).withColumn("large", (F.col("new") & (F.col("tokens") > F.col("half"))).cast("int"))
    larges = F.sum("large").over(whole.orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    sized = sized.withColumn("part", F.when(F.col("new"), F.struct(F.floor(F.col("start") / F.col("half")), 2 * larges - F.col("large"))))
    copied = F.max((~F.col("new")).cast("int")).over(whole)  # copies come first, as window 0
    cut = sized.withColumn("window", F.dense_rank().over(whole.orderBy(F.col("part").asc_nulls_first())) - copied)
    cut = cut.withColumns({"ends": F.max("stop").over(Window.partitionBy("conv_id", "section", "window")), "last": F.max("window").over(whole)})

    # A turn stands in its own window; the last ones also in the next, and the system turn in all that follow.
    at = lambda section, window: F.struct(section.alias("section"), window.cast("int").alias("window"))
    section, window, last = F.col("section"), F.col("window"), F.col("last")
    nothing = F.array().cast("array<struct<section: bigint, window: int>>")
    following = F.when(window < last, F.transform(F.sequence(window + 1, last), lambda w: at(section, w))).otherwise(nothing)
    next_one = F.array(F.when(window < last, at(section, window + 1)).otherwise(at(section + 1, F.lit(1))))
    later = F.when(F.col("system"), following).when(F.col("ends") - F.col("start") <= history, next_one).otherwise(nothing)
    own = F.when(F.col("new"), F.array(at(section, window))).otherwise(nothing)
    shown = cut.withColumn("shown", F.explode(F.concat(own, later))).withColumn("new", F.col("new") & (F.col("shown") == at(section, window)))
    shown = shown.select("conv_id", "shown.*", "new", "system", "place", "tokens", "role", "head", "body")

    # Repeated turns give way where a new one leaves no room. Nothing follows the last window of a conversation.
    inside = Window.partitionBy("conv_id", "section", "window")
    shown = shown.withColumns({"all": F.sum("tokens").over(inside), "fresh": F.sum(F.when(F.col("new"), F.col("tokens"))).over(inside)})
    shown = shown.where(F.col("new") | (F.col("fresh").isNotNull() & ((F.col("all") <= budget) | (F.col("system") & (F.col("fresh") + F.col("tokens") <= budget)))))

    # Character offsets inside each window are prefix sums too.
    size = F.length("head") + F.length("body") + len(_END)
    ends = F.sum(size).over(inside.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)) - len(_END)
    span = F.when(F.col("new") & (F.col("role") == "assistant"), F.struct((ends - F.length("body")).alias("start"), ends.alias("end")))
    rows = shown.withColumns({"span": span, "turn": F.struct("place", F.concat("head", "body", F.lit(_END)).alias("text"))})
    return rows.groupBy("conv_id", "section", "window").agg(
        F.min(F.when(F.col("new"), F.col("place"))).alias("first"),
        F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["text"]), "").alias("text"),
        F.sort_array(F.collect_list("span")).alias("loss"), F.count_if(~F.col("new")).alias("repeated"), F.sum("tokens").alias("tokens"),
    ).select("conv_id", F.col("first").alias("window"), "text", "loss", "repeated", "tokens")


def read_window(text: str, loss: list[tuple[int, int]], repeated: int) -> tuple[list[tuple[str, str]], list[str]]:
    """The new turns (role, text) of a window, and the texts under its loss mask."""
    turns = [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]
    return turns[repeated:], [unescape(text[a:b]) for a, b in loss]


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its windows in order; only one window is held at a time."""
    names = [c.split()[0] for c in _READ.split(", ")]
    current, state = (), None
    rows = lambda done: pa.RecordBatch.from_pylist(done, pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in names]))
    end = lambda: {"conv_id": current[0], "n_turns": state[0], "turns_sha256": state[1].hexdigest(), "loss_chars": state[2], "loss_sha256": state[3].hexdigest(), "formatted_chars": state[4]}
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current != (row["conv_id"],):
                if state:
                    done.append(end())
                current, state = (row["conv_id"],), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            turns, loss = read_window(row["text"], [(s["start"], s["end"]) for s in row["loss"]], row["repeated"])
            state[0] += len(turns)
            for role, text in turns:
                state[1].update(f"{role}\n{text}\n".encode())
            for text in loss:
                state[2] += len(text)
                state[3].update(text.encode())
            state[4] += len(row["text"])
        if done:
            yield rows(done)
    if state:
        yield rows([end()])


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from them: turns, texts under the loss mask, characters.

    A digest runs over a conversation in order, so one task reads all of its windows, a batch at a time."""
    windows = windows.select("conv_id", "window", "text", "loss", "repeated")
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(_read_back, _READ)

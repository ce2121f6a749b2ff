"""Format conversations as training windows of bounded length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
#: Turn numbers whose token sums are taken together, so that a huge conversation is summed in many tasks.
TURN_BLOCK = 1024


def escape(text: Column) -> Column:
    """Replace the characters that could start a control string."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def estimated_tokens(text: Column) -> Column:
    """About one token for four characters, and four for the turn's marks."""
    return F.ceil(F.length(text) / 4) + 4


def _with_sums(rows: DataFrame, system_room: int) -> DataFrame:
    """Add what the turns around each one hold, in tokens.

    ``before`` counts all earlier turns of the conversation, ``previous`` the
    last of them, ``total`` the conversation and ``system`` the system turn
    that opens it, or zero if there is none within ``system_room``. Blocks of
    turns are summed first, and then the turns within each block.
    """
    block = F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-(2 ** 62)))
    rows = rows.withColumn("block", block)
    order = ["turn", "role", "text_hash", "tokens"]
    totals = rows.groupBy("conv", "block").agg(
        F.sum("tokens").alias("block_tokens"), F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last"))
    whole, blocks = Window.partitionBy("conv"), Window.partitionBy("conv").orderBy("block")
    first = F.first("first").over(blocks)
    opens = (first["role"] == "system") & (first["tokens"] <= system_room)
    totals = totals.select(
        F.col("conv").alias("of"), F.col("block").alias("in_block"),
        (F.sum("block_tokens").over(blocks) - F.col("block_tokens")).alias("block_before"),
        F.lag("last.tokens", 1, 0).over(blocks).alias("block_previous"), F.sum("block_tokens").over(whole).alias("total"),
        F.when(opens, first["tokens"]).otherwise(0).alias("system"))
    inside = Window.partitionBy("conv", "block").orderBy(*order)
    upto = F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumns({"upto": upto, "previous": F.lag("tokens").over(inside)})
    same = F.col("conv").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in_block"))
    return rows.join(totals, same).withColumns({
        "before": F.col("block_before") + F.col("upto") - F.col("tokens"),
        "previous": F.coalesce("previous", "block_previous")}).drop(
        "of", "in_block", "block", "block_before", "block_previous", "upto")


def _own_window(budget: int, history: int) -> Column:
    """Number of the window that a turn is new in.

    A window takes the turns that begin in one stretch of the conversation,
    three quarters as long as the room beside the system turn and the history.
    Two kinds of turn get a window of their own: the last of a stretch if it
    runs beyond that room, and an answer that begins a stretch after a turn
    too long for the history, so that both fit.
    """
    before, tokens = F.col("before"), F.col("tokens")
    room = F.greatest(budget - F.col("system") - history, F.lit(1))
    length = F.ceil(room * 3 / 4)
    stretch = F.floor(before / length)
    parted = (F.col("role") == "assistant") & (F.floor((before - F.col("previous")) / length) < stretch) & (
        F.col("previous") > history) & (F.col("previous") + tokens <= budget)
    place = F.when(before + tokens - stretch * length > room, 2).when(parted, 0).otherwise(1)
    return F.when(F.col("total") <= budget, F.lit(0).cast("long")).otherwise(3 * stretch + place)


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 384, tokens: Column | None = None,
                 conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Cut every conversation into windows of whole turns within a budget of tokens.

    A conversation within the budget is one window. Others are cut by prefix
    sums of the turns' tokens; a window with a single new turn may exceed the
    budget, if that turn leaves no room for the system turn. Every window after
    the first starts with the system turn that opens the conversation, if it
    fits a quarter of the budget, and with the last turns of the window before,
    up to ``history`` tokens. The turn before an answer is always there if both
    fit the budget, if need be in place of the system turn.

    Returns per window: the conversation, ``window`` (ascending in turn order),
    ``text``, ``n_repeated`` (leading turns that an earlier window has too),
    ``loss`` (start and length, in characters, of what to train on: new
    assistant texts) and ``tokens``. ``tokens`` counts a turn's tokens if given.

    A turn reads ``<turn>role``, a line break, the text and ``</turn>``; ``&``
    and ``<`` are escaped, so no text can imitate these marks. Null roles and
    texts count as empty. Turns with equal numbers are ordered by role and
    text, repeated rows are turns of their own, and null numbers come first.
    """
    text = F.coalesce(text_col, F.lit(""))
    size = estimated_tokens(text) if tokens is None else F.coalesce(tokens, F.lit(0))
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        text.alias("text"), F.xxhash64(text).alias("text_hash"), F.greatest(size, F.lit(1)).cast("long").alias("tokens"))
    system_room = budget // 4
    rows = _with_sums(rows, system_room).withColumn("window", _own_window(budget, history))

    spans = rows.groupBy("conv", "window").agg(
        F.max(F.col("before") + F.col("tokens")).alias("end"), F.sum("tokens").alias("size"),
        F.min(F.struct("before", "role"))["role"].alias("first_role"), F.max(F.struct("before", "tokens")).alias("last"))
    following = Window.partitionBy("conv").orderBy("window")
    spans = spans.select(F.col("conv").alias("of"), F.col("window").alias("own"), "end", "last",
                         F.lead("window").over(following).alias("next"), F.lead("size").over(following).alias("next_size"),
                         (F.lead("first_role").over(following) == "assistant").alias("answered"))
    opening = (F.col("before") == 0) & (F.col("system") > 0)
    turn = F.struct("before", "role", "text", "tokens")
    same = F.col("conv").eqNullSafe(F.col("of")) & (F.col("window") == F.col("own"))
    asked = F.col("answered") & (F.col("last.tokens") + F.col("next_size") <= budget)
    recent = F.col("end") - F.col("before") <= F.least(F.lit(history), budget - F.col("system") - F.col("next_size"))
    again = F.col("next").isNotNull() & (recent | asked & (F.col("before") == F.col("last.before"))) & ~opening
    places = F.array(F.struct("window", F.lit(False).alias("repeated")),
                     F.when(again, F.struct(F.col("next").alias("window"), F.lit(True).alias("repeated"))))
    placed = rows.join(spans, same).select("conv", turn.alias("turn"), F.explode(F.array_compact(places)).alias("place"))
    system = rows.where(opening).select("conv", turn.alias("turn"))
    crowded = asked & (F.col("last.before") > 0) & (F.col("last.tokens") + F.col("next_size") + F.col("turn.tokens") > budget)
    kept = spans.where("next IS NOT NULL").join(system, F.col("conv").eqNullSafe(F.col("of"))).where(~crowded).select(
        "conv", "turn", F.struct(F.col("next").alias("window"), F.lit(True).alias("repeated")).alias("place"))

    role = F.replace(escape(F.col("turn.role")), F.lit("\n"), F.lit("&#10;"))
    head, body = F.concat(F.lit("<turn>"), role, F.lit("\n")), escape(F.col("turn.text"))
    pieces = placed.union(kept).select(
        "conv", "place.window", F.struct(
            "turn.before", "place.repeated", F.concat(head, body, F.lit(TURN_END)).alias("text"),
            F.length(head).alias("head"), F.length(body).alias("body"), "turn.tokens",
            (~F.col("place.repeated") & (F.col("turn.role") == "assistant")).alias("trained")).alias("piece"))
    windows = pieces.groupBy("conv", "window").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    loss = F.expr(f"""
        aggregate(pieces, CAST((1, array()) AS struct<next:int, loss:array<struct<start:int, length:int>>>), (done, p) ->
            named_struct('next', done.next + p.head + p.body + {len(TURN_END)},
                         'loss', IF(p.trained, concat(done.loss, array(
                             named_struct('start', done.next + p.head, 'length', p.body))), done.loss))).loss""")
    return windows.select(
        F.col("conv").alias(conv_col), "window", F.array_join("pieces.text", "").alias("text"),
        F.size(F.filter("pieces.repeated", lambda x: x)).alias("n_repeated"), loss.alias("loss"),
        F.aggregate("pieces.tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("tokens"))


def new_turns() -> Column:
    """Read the turns that a window adds back from its text, as (role, text)."""
    turns = F.split(F.col("text"), TURN_END)
    added = F.slice(turns, F.col("n_repeated") + 1, F.size(turns) - 1 - F.col("n_repeated"))
    return F.transform(added, lambda turn: F.struct(
        unescape(F.replace(F.regexp_extract(turn, r"^<turn>([^\n]*)\n", 1), F.lit("&#10;"), F.lit("\n"))).alias("role"),
        unescape(F.regexp_replace(turn, r"^<turn>[^\n]*\n", "")).alias("text")))


def trained_text() -> Column:
    """The text under a window's loss mask, unescaped."""
    parts = F.transform("loss", lambda span: F.substring(F.col("text"), span["start"], span["length"]))
    return unescape(F.array_join(parts, ""))

"""Conversations as training windows in the ChatML template, with a loss mask. Built-in functions only.

A conversation that exceeds the token budget is continued in further windows. Each of those begins with the system
turn and a little history, and the mask covers every assistant text in exactly one window.

An endless conversation is shared among tasks in sections, which never show in the result. Each section tells, for
every turn at which its first window could open, where the next section's then does. A prefix scan composes these maps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, col, project
from chartloom.operators.sequencing import with_ordinal
from chartloom.sources.storage import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"

# A turn has at least its two markers and two line breaks. That bounds the turns of a window.
_MIN_TOKENS = 4

# A section has so many turns of its own, or as many as a window can hold.
SECTION_TURNS = 1024


def escape(text: Column) -> Column:
    """Put a further backslash between each ``<`` and a ``|`` that follows it, so that no control string remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(
        F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )


def _unescape_role(role: Column) -> Column:
    return unescape(
        F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    )


def _render_turns(turns: DataFrame, tokens: ColumnOrName | None) -> DataFrame:
    """Each turn in the template, with its ``ordinal``, its ``tokens`` and the earlier ``system`` turn in force."""
    said = {name: F.coalesce(name, F.lit("")) for name in ("role", "text")}
    turns = project(
        turns,
        "conv_id turn",
        **said,
        tokens=col(F.lit(None) if tokens is None else tokens).cast("long"),
    )
    header = F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n"))
    rendered = F.concat(header, escape(F.col("text")), F.lit(TURN_END))
    counted = F.greatest(
        F.coalesce("tokens", F.octet_length(rendered)), F.lit(_MIN_TOKENS)
    )
    turns = turns.withColumn("tokens", counted)
    is_system = F.col("role") == "system"
    turns = turns.withColumn("as_system", F.when(is_system, F.struct("text", "tokens")))
    turns = with_ordinal(
        turns, ["conv_id"], ["turn", "role", "text"], previous={"system": "as_system"}
    )
    system = F.concat(
        F.lit(f"{TURN_START}system\n"), escape(F.col("system.text")), F.lit(TURN_END)
    )
    return project(
        turns,
        "conv_id ordinal tokens",
        is_system=is_system,
        rendered=rendered,
        target_from=F.when(F.col("role") == "assistant", F.length(header)),
        system=F.when(~is_system, system),
        system_tokens=F.coalesce(F.when(~is_system, F.col("system.tokens")), F.lit(0)),
    )


def _split_into_sections(
    turns: DataFrame, size: int, budget: int, history_turns: int, history_tokens: int
) -> DataFrame:
    """The ``turns`` of each section, between those that its windows may show too, and its ``system`` turn.

    Its own turns have an ``offset`` from 0 up to ``size``. Each turn says what a window that opened with it would
    hold: ``n_history`` earlier turns, and later ones while their prefix sum of tokens, ``after``, is within ``limit``.
    """
    shifts = -(budget // _MIN_TOKENS + 1), history_turns
    earliest, latest = (
        F.expr(f"greatest(ordinal - 1 + {shift}, 0) DIV {size}") for shift in shifts
    )
    in_order = Window.partitionBy("conv_id", "section").orderBy("ordinal")
    turns = turns.withColumn(
        "section", F.explode(F.sequence(earliest, latest))
    ).withColumns(
        {
            "offset": (F.col("ordinal") - 1 - F.col("section") * size).cast("int"),
            "place": F.row_number().over(in_order) - 1,
            "after": F.sum("tokens").over(in_order),
            "chars_before": F.sum(F.length("rendered")).over(in_order)
            - F.length("rendered"),
        }
    )
    turns = turns.withColumn("before", F.col("after") - F.col("tokens")).withColumns(
        {
            "system_place": F.coalesce(
                F.max(F.when(F.col("is_system"), F.col("place"))).over(in_order),
                F.lit(-1),
            ),
            "recent": F.collect_list(F.struct("place", "before")).over(
                in_order.rowsBetween(-history_turns, 0)
            ),
        }
    )
    room = F.least(
        F.lit(history_tokens), budget - F.col("system_tokens") - F.col("tokens")
    )
    history = F.filter(
        "recent",
        lambda past: past.place.between(F.col("system_place") + 1, F.col("place") - 1)
        & (F.col("before") - past.before <= room),
    )
    turn = F.struct(
        *"place ordinal offset is_system before after chars_before rendered target_from".split(),
        "system_place",
        "system_tokens",
        F.size(history).alias("n_history"),
        (
            F.coalesce(F.get(history, 0).before, "before")
            + budget
            - F.col("system_tokens")
        ).alias("limit"),
    )
    return turns.groupBy("conv_id", "section").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.max(F.when(F.col("place") == 0, F.col("system"))).alias("system"),
    )


def _window_starts(entry: Column) -> Column:
    """The places of the turns that open a window: that at offset ``entry``, and each that the last cannot hold."""

    def step(state: Column, turn: Column) -> Column:
        opened = F.struct(
            turn.limit.alias("limit"),
            F.array_append(state.places, turn.place).alias("places"),
        )
        return F.when(
            (turn.offset >= entry) & (turn.after > state.limit), opened
        ).otherwise(state)

    nothing = F.expr(
        "CAST(struct(-1, array()) AS struct<limit: long, places: array<int>>)"
    )
    return F.aggregate("turns", nothing, step).places


def _with_entry_offsets(
    sections: DataFrame, size: int, budget: int, most_sections: int
) -> DataFrame:
    """Add to all but the first section of each conversation the offset, ``entry``, at which its first window opens."""
    turns = F.col("turns")

    def exit_from(entry: Column) -> Column:
        beyond = F.filter(
            F.transform(_window_starts(entry), lambda place: turns[place].offset),
            lambda at: at >= size,
        )
        return F.coalesce(F.get(beyond, 0), F.element_at(turns, -1).offset + 1) - size

    # The window that is open at a section's start takes at most those turns that fit the budget together.
    own = sections.withColumn(
        "start", F.get(F.filter(turns, lambda turn: turn.offset == 0), 0).before
    )
    takeable = F.size(
        F.filter(
            turns,
            lambda turn: (turn.offset >= 0) & (turn.after - F.col("start") <= budget),
        )
    )
    maps = project(
        own,
        "conv_id section",
        exits=F.transform(F.sequence(F.lit(0), takeable), exit_from),
    )
    in_order = Window.partitionBy("conv_id").orderBy("section")
    for doubling in range((most_sections - 2).bit_length()):
        composed = F.coalesce(
            F.transform("earlier", lambda entry: F.get("exits", entry)), "exits"
        )
        maps = maps.withColumn(
            "earlier", F.lag("exits", 1 << doubling).over(in_order)
        ).withColumn("exits", composed)
    entries = project(
        maps, whose="conv_id", entered=F.col("section") + 1, entry=F.col("exits")[0]
    )
    return sections.join(
        entries, F.expr("conv_id <=> whose AND section = entered")
    ).drop("whose", "entered")


def _build_window(first: Column, end: Column) -> Column:
    """The window whose new turns are those of its section from place ``first`` up to ``end``."""
    turns = F.col("turns")
    opening = turns[first]
    shown_from = first - opening.n_history
    in_force = F.coalesce(F.get(turns, opening.system_place).rendered, F.col("system"))
    system = F.coalesce(F.when(~opening.is_system, in_force), F.lit(""))
    shift = F.length(system) - turns[shown_from].chars_before

    def masked(turn: Column) -> Column:
        length = F.length(turn.rendered) - turn.target_from - len(TURN_END)
        start = (turn.chars_before + turn.target_from + shift).cast("int")
        return F.struct(start.alias("start"), length.alias("length"))

    targets = F.filter(
        F.slice(turns, first + 1, end - first),
        lambda turn: turn.target_from.isNotNull(),
    )
    return F.struct(
        opening.ordinal.alias("first_turn"),
        (opening.n_history + (system != "").cast("int")).alias("n_repeated"),
        (opening.system_tokens + turns[end - 1].after - turns[shown_from].before).alias(
            "n_tokens"
        ),
        F.concat(
            system,
            F.array_join(F.slice(turns, shown_from + 1, end - shown_from).rendered, ""),
        ).alias("text"),
        F.transform(targets, masked).alias("loss_spans"),
    )


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 256,
    tokens: ColumnOrName | None = None,
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of at most ``budget`` tokens.

    A window has its ``conv_id``, the ordinal from 1 of its ``first_turn`` that is new, ``n_tokens``, its ``text``
    and the ``loss_spans`` in it, in characters from 0. Its first ``n_repeated`` turns carry no loss: the latest
    system turn, and up to ``history_turns`` earlier ones of ``history_tokens`` together. A turn is never cut, so
    one that exceeds the budget beside the system turn gets a window of its own, marked ``over_budget``.

    ``tokens`` gives each turn's count, template included. Where it is null or not given, the turn's UTF-8 bytes stand
    in, which no byte-level tokenizer exceeds: the budget always holds, and true counts fill it better.

    A null role or text counts as empty, and a null ``conv_id`` is a conversation like any other. Turns sort by
    ``turn`` with null first, then by role and text; a repeated row is a repeated turn. Other columns are ignored.
    An empty table gives an empty result.
    """
    size = max(SECTION_TURNS, budget // _MIN_TOKENS + 1)
    sections = _split_into_sections(
        _render_turns(turns, tokens), size, budget, history_turns, history_tokens
    )
    entered = sections.filter("section = 0").withColumn("entry", F.lit(0))
    longest = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    if longest > size:
        divided = stage(
            sections.filter((F.col("section") > 0) | (F.size("turns") > size))
        )
        entered = entered.unionByName(
            _with_entry_offsets(divided, size, budget, -(-longest // size))
        )
    is_own = F.filter("openings", lambda place: F.col("turns")[place].offset < size)
    opened = entered.withColumn("openings", _window_starts(F.col("entry"))).withColumn(
        "own", is_own
    )
    ends = F.slice(F.array_append("openings", F.size("turns")), 2, F.size("own"))
    windows = opened.select("conv_id", F.inline(F.zip_with("own", ends, _build_window)))
    return windows.withColumn("over_budget", F.col("n_tokens") > budget)


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a window, as they were before formatting."""
    roles, texts = (
        F.regexp_extract_all(text, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, said: F.struct(
            _unescape_role(role).alias("role"), unescape(said).alias("text")
        ),
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """The texts under a window's loss mask, as they were before formatting."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substring(text, span.start + 1, span.length)),
    )

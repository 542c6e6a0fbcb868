"""Chats with tool calls as checked, ordered and canonical JSON, on built-in functions.

A chat is a table of messages (conv_id, turn, role, text). A message may make `tool_calls`, and one with the role
`tool` answers the call named in its `tool_call_id`. Work is keyed by call and not by conversation, so one huge
conversation is spread like any other rows. A call id that very many rows share is salted.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.llm.json_schemas import find_violations
from searchlake.llm.steps import materialize_with_shuffle_cleanup
from searchlake.operators.joins import lookup_join, salted_join
from searchlake.workspace import materialize, get_shuffle_partitions

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
TOOL_ROLE = "tool"
MESSAGE = "message"
CALL = "tool_call"
RESULT = "tool_result"
TURNS_PER_PART = 2048
EVENTS_PER_CHUNK = 16_384
# Exact repeats of an event are dealt out in bundles, of which this many fill a sheet.
BUNDLES_PER_CHUNK = 16


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One (conv_id, turn, step, kind, call_id, json, problems) row per message, call and result.

    Ordered by `turn` and `step`, a message comes before its calls, a call after the calls that it `depends_on`, and a
    result right after its call, wherever it was logged. Calls that are free to go in any order keep the given one.
    `json` has sorted keys at every depth and no optional white space. `schemas` maps tool names to the JSON Schemas
    of their arguments. Nothing is dropped or cut; `problems` says what is wrong with a row:

    - calls: `unknown_tool`, `malformed_arguments`, the schema's `keyword:path`, `unanswered`, `duplicate_id` (the
      first call takes the results), `cyclic_dependency` (placed last) and `unmet_dependency` (on no earlier call);
    - results: `orphan_result` (left at its turn), `repeated_result` and `early_result` (logged before its call).

    A null id links to nothing. Null texts and roles are JSON nulls, null turns sort first, and null conv_ids form
    one conversation. Repeated rows stay repeated, and no rows give no rows. A table without the two tool columns is
    a plain chat, and other columns are ignored.
    """
    events = _extract_events(messages)
    links = materialize_with_shuffle_cleanup(_build_call_links(events))
    is_linkable = F.col("call_id").isNotNull()
    linked = _join_call_links(
        events.filter(is_linkable).withColumn("key", _call_key()), links
    )
    rows = linked.unionByName(events.filter(~is_linkable), allowMissingColumns=True)
    rows = rows.withColumn("parsed", F.try_parse_json("arguments"))

    kind, call = F.col("kind"), F.col("call")
    is_answer = (kind == RESULT) & call.isNotNull()
    problems = F.when(kind == CALL, _call_problems(schemas)).when(
        kind == RESULT, _result_problems()
    )
    return rows.select(
        "conv_id",
        F.when(is_answer, call["turn"]).otherwise(F.col("turn")).alias("turn"),
        F.when(is_answer, call["step"] + 1).otherwise(F.col("step")).alias("step"),
        kind,
        "call_id",
        _canonical_json().alias("json"),
        problems.otherwise(F.array()).alias("problems"),
    )


def build_transcripts(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    events_per_sheet: int = EVENTS_PER_CHUNK,
) -> DataFrame:
    """The events of `link_tool_calls` as one JSON array per conversation, with counts and all their problems.

    A conversation goes on in a new `part` every `turns_per_part` turns, and events without a turn form the part null.
    A part with more than `events_per_sheet` events, as repeated rows or null conv_ids can make it, goes on over
    several rows of about that size, in the order of `sheet`. Any other is sheet 0. Within a row, events that tie in
    turn and step are ordered by their JSON. `events` is read once to count and again to gather.
    """
    place = F.struct("conv_id", F.expr(f"turn DIV {int(turns_per_part)}").alias("part"))
    placed = events.select(
        place.alias("place"), "turn", "step", "kind", "json", "problems"
    )
    sheets = _assign_chunks(placed, events_per_sheet).select("place.*", "*")
    ordered = F.sort_array(F.collect_list(F.struct("turn", "step", "json", "problems")))
    parts = sheets.groupBy("conv_id", "part", "sheet").agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("kind") == CALL).alias("n_calls"),
        ordered.alias("events"),
    )
    problems = F.sort_array(F.array_distinct(F.flatten("events.problems")))
    chat = F.concat(F.lit("["), F.array_join("events.json", ","), F.lit("]"))
    return parts.withColumns(
        {"valid": F.size(problems) == 0, "problems": problems, "json": chat}
    ).drop("events")


def _assign_chunks(events: DataFrame, size: int) -> DataFrame:
    """Add the `sheet` of each event. Only those of crowded parts are shuffled for it."""
    crowded = materialize_with_shuffle_cleanup(
        events.groupBy("place").count().filter(F.col("count") > size).select("place")
    )
    on_first_sheet = events.withColumn("sheet", F.lit(0).cast("bigint"))
    if crowded.isEmpty():
        return on_first_sheet
    dealt = _split_into_chunks(
        lookup_join(events, crowded, ["place"], "left_semi"), size
    )
    return lookup_join(on_first_sheet, crowded, ["place"], "left_anti").unionByName(
        dealt
    )


def _split_into_chunks(events: DataFrame, size: int) -> DataFrame:
    """Cut parts into sheets without sorting them: events that tie own a range of ranks, and draw theirs by hash."""
    distinct = materialize_with_shuffle_cleanup(
        events.groupBy(events.columns).count()
    ).withColumn("tie", F.struct("place", "turn", "step"))
    # One row per turn and step of a part.
    earlier = (
        Window.partitionBy("tie.place")
        .orderBy("tie")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ties = distinct.groupBy("tie").agg(F.sum("count").alias("tied"))
    ties = materialize_with_shuffle_cleanup(
        ties.withColumn("before", F.coalesce(F.sum("tied").over(earlier), F.lit(0)))
    )
    bundle = max(1, size // BUNDLES_PER_CHUNK)
    bundles = distinct.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(bundle)))
    )
    sheet = F.expr(f"(before + pmod(xxhash64(json, first), tied)) DIV {int(size)}")
    dealt = lookup_join(bundles, ties, ["tie"]).withColumn("sheet", sheet)
    spread = dealt.repartition(
        get_shuffle_partitions(events.sparkSession), "place", "sheet"
    )
    copies = F.sequence(
        F.lit(1), F.least(F.col("count") - F.col("first"), F.lit(bundle))
    )
    return spread.withColumn("copy", F.explode(copies)).select(*events.columns, "sheet")


def _extract_events(messages: DataFrame) -> DataFrame:
    """Each message as an event at step 0, and its calls at the odd steps, which leaves room for their results."""
    for name, kind in {"tool_calls": CALLS_TYPE, "tool_call_id": "string"}.items():
        if name not in messages.columns:
            messages = messages.withColumn(name, F.lit(None).cast(kind))
    is_result = F.col("role") == TOOL_ROLE
    said = messages.select(
        "conv_id",
        "turn",
        F.lit(0).alias("step"),
        F.when(is_result, RESULT).otherwise(MESSAGE).alias("kind"),
        F.when(is_result, F.col("tool_call_id")).alias("call_id"),
        "role",
        "text",
    )
    callers = messages.select(
        "conv_id", "turn", "role", F.array_compact("tool_calls").alias("calls")
    )
    called = callers.select(
        "conv_id", "turn", "role", F.posexplode(_topological_sort(F.col("calls")))
    )
    called = called.select(
        "conv_id",
        "turn",
        (2 * F.col("pos") + 1).alias("step"),
        F.lit(CALL).alias("kind"),
        F.col("col.call.id").alias("call_id"),
        "role",
        "col.call.name",
        "col.call.arguments",
        "col.depends_on",
        "col.outside",
        "col.cyclic",
    )
    return said.unionByName(materialize(called), allowMissingColumns=True)


def _topological_sort(calls: Column) -> Column:
    """Kahn's algorithm on one message's calls: each wave places those that wait for no unplaced call."""
    ids = calls["id"]

    def needs(call: Column) -> Column:
        return F.sort_array(
            F.array_distinct(F.coalesce(F.array_compact(call["depends_on"]), F.array()))
        )

    def next_wave(waves: Column, wave: Column) -> Column:
        def is_placed(needed: Column) -> Column:
            place = F.array_position(ids, needed).cast("int")
            return (place == 0) | F.get(waves, place - 1).isNotNull()

        def place(call: Column, own: Column) -> Column:
            return F.coalesce(own, F.when(F.forall(needs(call), is_placed), wave))

        return F.when(
            F.exists(waves, lambda own: own.isNull()), F.zip_with(calls, waves, place)
        ).otherwise(waves)

    def described(wave: Column, place: Column) -> Column:
        return F.struct(
            wave.isNull().alias("cyclic"),
            wave.alias("wave"),
            place.alias("place"),
            calls[place].alias("call"),
            needs(calls[place]).alias("depends_on"),
            F.array_except(needs(calls[place]), ids).alias("outside"),
        )

    unplaced = F.array_repeat(F.lit(None).cast("int"), F.size(calls))
    waves = F.aggregate(F.transform(calls, lambda _, wave: wave), unplaced, next_wave)
    return F.sort_array(F.transform(waves, described))


def _call_key(call_id: str = "call_id") -> Column:
    return F.struct("conv_id", F.col(call_id).alias("call_id"))


def _join_call_links(rows: DataFrame, links: DataFrame) -> DataFrame:
    return salted_join(rows, links, ["key"], "left", strategy="shuffle_hash")


def _build_call_links(events: DataFrame) -> DataFrame:
    """One row per call id of a conversation: its first `call`, its counts, and whether a dependency is `unmet`."""
    is_call = F.col("kind") == CALL
    first_call = F.min(F.when(is_call, F.struct("turn", "step", "name")))
    named = events.filter(F.col("call_id").isNotNull()).withColumn("key", _call_key())
    links = named.groupBy("key").agg(
        first_call.alias("call"),
        F.count_if(is_call).alias("n_calls"),
        F.count_if(~is_call).alias("n_results"),
    )
    links = materialize_with_shuffle_cleanup(links)
    needed = named.select(
        "conv_id",
        "turn",
        F.col("key").alias("caller"),
        F.explode("outside").alias("needed"),
    )
    found = _join_call_links(needed.withColumn("key", _call_key("needed")), links)
    unmet = found.filter(~F.coalesce(F.col("call.turn") < F.col("turn"), F.lit(False)))
    unmet = unmet.select(
        F.col("caller").alias("key"), F.lit(True).alias("unmet")
    ).distinct()
    return links.join(unmet.hint("shuffle_hash"), "key", "left")


def _matching_labels(tests: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*[F.when(test, label) for label, test in tests.items()])
    )


def _call_problems(schemas: Mapping[str, Mapping]) -> Column:
    by_tool = [
        F.when(F.col("name") == tool, find_violations(F.col("parsed"), schema))
        for tool, schema in schemas.items()
    ]
    tests = {
        "malformed_arguments": F.col("parsed").isNull(),
        "unanswered": F.coalesce("n_results", F.lit(0)) == 0,
        "duplicate_id": F.col("n_calls") > 1,
        "cyclic_dependency": F.col("cyclic"),
        "unmet_dependency": F.col("unmet"),
    }
    return F.concat(
        F.coalesce(*by_tool, F.lit(["unknown_tool"])), _matching_labels(tests)
    )


def _result_problems() -> Column:
    tests = {
        "orphan_result": F.col("call").isNull(),
        "repeated_result": F.col("n_results") > 1,
        "early_result": F.col("turn") < F.col("call.turn"),
    }
    return _matching_labels(tests)


def _canonical_json() -> Column:
    def written(**fields: str) -> Column:
        named = sorted((fields | {"role": "role", "type": "kind"}).items())
        return F.to_json(
            F.struct(*[F.col(column).alias(key) for key, column in named]),
            {"ignoreNullFields": "false"},
        )

    kind = F.col("kind")
    call = {"id": "call_id", "name": "name", "depends_on": "depends_on"}
    return (
        F.when(kind == MESSAGE, written(content="text"))
        .when(kind == RESULT, written(content="text", id="call_id", name="call.name"))
        .when(F.col("parsed").isNull(), written(raw_arguments="arguments", **call))
        .otherwise(written(arguments="parsed", **call))
    )

"""Landed sportsbook payloads: parsing with a declared schema and flattening.

A payload is one JSON response stored as text beside its file name.  Bodies
are parsed with ``from_json`` against :data:`PAYLOAD_DDL`; a body that is not
a JSON object with an ``eventGroup`` object is corrupt and is set aside rather
than failing the job.  Every flattening step is a chain of generators over
one row's arrays, so none of them shuffles: each payload is handled where it
is read.

Offers sit in ``eventGroup.offerCategories[].offerSubcategoryDescriptors[]
.offerSubcategory.offers[][]`` (a list of lists).  :func:`offer_rows` gathers
them into one array per file in document order, so ``posexplode`` numbers
them (the offer ordinal) without a window or a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propcast.functions import odds
from propcast.functions.stamps import filename_stamp, stamp_to_timestamp
from propcast.schemas import PAYLOAD_DDL

SEASON_PREFIX = "season-"
#: What is kept of a payload that does not parse.
CORRUPT_COLUMNS = ["file_name", "feed", "landed_at", "body"]


def parse(payloads: DataFrame) -> DataFrame:
    """Adds ``doc`` (the parsed body) and ``parsed`` (whether it is usable).

    A body is usable if it is one JSON object, with nothing after it, whose
    eventGroup is an object.  Fields of an unexpected type do not make it corrupt.
    The parser stops at the end of an object, so the body is read as the only
    element of a list, which shows whether anything follows.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"array<struct<{PAYLOAD_DDL}>>", {"mode": "PERMISSIVE"})
    docs = payloads.select("*", once(listed).alias("_docs"))
    doc = F.when(F.size("_docs") == 1, F.get("_docs", F.lit(0)))
    return docs.withColumn("doc", doc).drop("_docs").withColumn("parsed", F.coalesce(F.col("doc.eventGroup").isNotNull(), F.lit(False)))


def once(value: Column) -> Column:
    """A generator of the value alone: what uses the column later does not compute the value again."""
    return F.explode(F.array(value))


def parsed_only(payloads: DataFrame) -> DataFrame:
    """Usable payloads with their parsed ``doc``."""
    return parse(payloads).where("parsed")


def season_feeds(payloads: DataFrame) -> DataFrame:
    """Payloads of season-long feeds (feed slug starting with 'season-')."""
    return payloads.where(F.col("feed").startswith(SEASON_PREFIX))


def weekly_feeds(payloads: DataFrame) -> DataFrame:
    """Payloads of weekly feeds."""
    return payloads.where(~F.col("feed").startswith(SEASON_PREFIX))


def _arr(c: Column) -> Column:
    return F.coalesce(c, F.array())


def offer_rows(doc: Column) -> Column:
    """All offers of a document in document order (categories, descriptors,
    inner lists, offers), each with its category and descriptor fields.

    Descriptors without an offerSubcategory, and NULL lists or offers,
    contribute nothing.
    """

    def per_offer(c, d):
        return lambda o: F.struct(
            c["offerCategoryId"].alias("category_id"),
            c["name"].alias("category_name"),
            d["subcategoryId"].alias("subcategory_id"),
            d["name"].alias("subcategory_name"),
            o.alias("offer"),
        )

    def per_descriptor(c):
        return lambda d: F.flatten(
            F.transform(
                _arr(d["offerSubcategory"]["offers"]),
                lambda lst: F.transform(F.filter(_arr(lst), lambda o: o.isNotNull()), per_offer(c, d)),
            )
        )

    def per_category(c):
        return F.flatten(F.transform(_arr(c["offerSubcategoryDescriptors"]), per_descriptor(c)))

    return F.flatten(F.transform(_arr(doc["eventGroup"]["offerCategories"]), per_category))


def offers(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per offer: file_name, ``keep`` columns, offer_ordinal (0-based in
    document order) and the offer with its category and descriptor fields."""
    return parsed.select(
        "file_name", *keep, F.posexplode(offer_rows(F.col("doc"))).alias("offer_ordinal", "o")
    ).select("file_name", *keep, F.col("offer_ordinal").cast("int").alias("offer_ordinal"), "o.*")


def outcomes(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per outcome of each offer, with outcome_index (0-based).
    Offers without outcomes give none."""
    return offers(parsed, *keep).select(
        "*", F.posexplode(F.col("offer.outcomes")).alias("outcome_index", "outcome")
    ).withColumn("outcome_index", F.col("outcome_index").cast("int"))


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def offers_flatten(parsed: DataFrame) -> DataFrame:
    """The 15 offers-table columns, one row per participant of each outcome.

    Missing or null text is "" except the subcategory id and participant id
    (NULL); decimal odds and line stay NULL when absent.  The stamp is the
    first 14 digits of the file name, so replays of a file agree.
    """
    rows = outcomes(parsed).select(
        "file_name", "subcategory_id", "subcategory_name", "offer", "outcome",
        F.explode(F.col("outcome.participants")).alias("participant"),
    )
    return rows.select(*_offer_columns())


def landed_rows(parsed: DataFrame) -> DataFrame:
    """The rows of :func:`offers_flatten` and the corrupt payloads, in one pass.

    Adds ``parsed`` and, for corrupt payloads only, file_name, feed, landed_at and
    body, whose offer columns say nothing.
    """
    corrupt = ~F.col("parsed")
    aside = [F.when(corrupt, F.col(c)).alias(f"corrupt_{c}") for c in CORRUPT_COLUMNS]
    rows = parsed.select("file_name", "parsed", *aside, F.explode_outer(offer_rows(F.col("doc"))).alias("o"))
    rows = rows.select("*", "o.*", F.explode_outer("o.offer.outcomes").alias("outcome"))
    rows = rows.select("*", F.posexplode_outer("outcome.participants").alias("place", "participant"))
    return rows.where(corrupt | F.col("place").isNotNull()).select("parsed", *(f"corrupt_{c}" for c in CORRUPT_COLUMNS), *_offer_columns())


def corrupt_payloads(landed: DataFrame) -> DataFrame:
    """The corrupt payloads of :func:`landed_rows` as they landed."""
    return landed.where("not parsed").select(*(F.col(f"corrupt_{c}").alias(c) for c in CORRUPT_COLUMNS))


def _offer_columns() -> list[Column]:
    return [
        F.col("subcategory_id").alias("subcategory_subcategoryId"),
        _text(F.col("subcategory_name")).alias("subcategory_name"),
        _text(F.col("offer.label")).alias("offer_label"),
        _text(F.col("offer.providerOfferId")).alias("offer_providerOfferId"),
        _text(F.col("offer.eventId")).alias("offer_eventId"),
        _text(F.col("offer.eventGroupId")).alias("offer_eventGroupId"),
        _text(F.col("offer.playerNameIdentifier")).alias("offer_playerNameIdentifier"),
        _text(F.col("outcome.label")).alias("outcome_label"),
        _text(F.col("outcome.oddsAmerican")).alias("outcome_oddsAmerican"),
        number_or_null(F.col("outcome.oddsDecimal")).alias("outcome_oddsDecimal"),
        number_or_null(F.col("outcome.line")).alias("outcome_line"),
        F.col("participant.id").alias("participant_id"),
        _text(F.col("participant.name")).alias("participant_name"),
        _text(F.col("participant.type")).alias("participant_type"),
        stamp_to_timestamp(filename_stamp(F.col("file_name"))).alias("timestamp"),
    ]


def outcomes_flatten(parsed: DataFrame) -> DataFrame:
    """One row per outcome with its offer, category and descriptor fields;
    participants are not needed, so game lines are covered too."""
    return outcomes(parsed).select(
        "file_name",
        "category_id",
        "subcategory_id",
        "subcategory_name",
        "offer_ordinal",
        "outcome_index",
        F.col("offer.label").alias("offer_label"),
        F.col("offer.eventId").alias("event_id"),
        F.col("outcome.label").alias("outcome_label"),
        F.col("outcome.oddsAmerican").alias("odds_american"),
        number_or_null(F.col("outcome.oddsDecimal")).alias("odds_decimal"),
        number_or_null(F.col("outcome.line")).alias("line"),
    )


def events_table(parsed: DataFrame) -> DataFrame:
    """One row per event of each payload, nested fields as named columns."""
    ev = parsed.select("file_name", F.posexplode(F.col("doc.eventGroup.events")).alias("event_index", "e"))
    return ev.select(
        "file_name",
        F.col("event_index").cast("int").alias("event_index"),
        F.col("e.eventId").alias("event_id"),
        F.col("e.name").alias("event_name"),
        F.col("e.startDate").alias("start_date"),
        F.col("e.team1.teamId").alias("team1_id"),
        F.col("e.team1.name").alias("team1_name"),
        F.col("e.team2.teamId").alias("team2_id"),
        F.col("e.team2.name").alias("team2_name"),
        F.col("e.eventStatus.state").alias("event_state"),
    )


def whole_number(text: Column) -> Column:
    """The whole number that a text such as "3" or "3.0" stands for, else NULL."""
    number = number_or_null(text)
    return F.when(number == F.floor(number), number).try_cast("int")


def game_status(parsed: DataFrame) -> DataFrame:
    """The newest known state of every game over all weekly payloads.

    All values of a game come from its newest appearance: greatest stamp, then
    greatest file name, then last place in the file.  Appearances are reduced
    per file first, so a game in very many files is combined before the shuffle.
    """
    seen = weekly_feeds(parsed).select("file_name", F.posexplode("doc.eventGroup.events").alias("place", "e"))
    per_file = seen.where("e.eventId is not null").groupBy(F.col("e.eventId").alias("event_id"), "file_name")
    per_file = per_file.agg(F.max_by("e", "place").alias("e"))
    newest = F.struct(filename_stamp(F.col("file_name")), "file_name")
    games = per_file.groupBy("event_id").agg(
        F.max_by("e", newest).alias("e"), F.count("*").alias("file_count"), F.max_by("file_name", newest).alias("last_file")
    )
    running = F.col("e.eventStatus.isClockRunning")
    return games.select(
        "event_id",
        F.col("e.name").alias("event_name"),
        F.col("e.startDate").alias("start_date"),
        F.col("e.team1.name").alias("team1_name"),
        F.col("e.team2.name").alias("team2_name"),
        F.col("e.eventStatus.state").alias("event_state"),
        whole_number(F.col("e.eventStatus.minute")).alias("minute"),
        whole_number(F.col("e.eventStatus.second")).alias("second"),
        F.when(running.isin("true", "false"), running == "true").alias("is_clock_running"),
        "file_count",
        "last_file",
    )


def events_by_id(doc: Column) -> Column:
    """Map from event id to event; of several with one id the first counts."""
    events = F.filter(_arr(doc["eventGroup"]["events"]), lambda e: e["eventId"].isNotNull())
    ids = F.transform(events, lambda e: e["eventId"])
    first = F.filter(events, lambda e, i: F.array_position(ids, e["eventId"]) == i + 1)
    return F.map_from_entries(F.transform(first, lambda e: F.struct(e["eventId"], e)))


def offers_with_events(parsed: DataFrame, *keep: str) -> DataFrame:
    """:func:`offers` with the ``event`` of each, NULL if the file does not hold it.

    An offer and its event come in one document, so they are matched inside its
    row; nothing is joined or shuffled.
    """
    known = parsed.select("file_name", *keep, "doc", once(events_by_id(F.col("doc"))).alias("events"))
    matched = F.transform(
        offer_rows(F.col("doc")), lambda o: F.struct(o.alias("o"), F.try_element_at("events", o["offer"]["eventId"]).alias("event"))
    )
    rows = known.select("file_name", *keep, F.posexplode(matched).alias("offer_ordinal", "m"))
    return rows.select("file_name", *keep, F.col("offer_ordinal").cast("int").alias("offer_ordinal"), "m.o.*", "m.event")


def outcome_event_left_join(parsed: DataFrame) -> DataFrame:
    """Weekly outcomes with their event's name, teams and start; outcomes
    whose event is missing keep NULLs.  A file listing an event twice uses
    the first listing."""
    rows = offers_with_events(weekly_feeds(parsed)).select("*", F.posexplode("offer.outcomes").alias("outcome_index", "outcome"))
    return rows.select(
        "file_name",
        "category_id",
        "subcategory_id",
        "offer_ordinal",
        F.col("outcome_index").cast("int").alias("outcome_index"),
        F.col("outcome.label").alias("outcome_label"),
        F.col("outcome.oddsAmerican").alias("odds_american"),
        number_or_null(F.col("outcome.line")).alias("line"),
        F.col("offer.eventId").alias("event_id"),
        F.col("event.name").alias("event_name"),
        F.col("event.team1.name").alias("team1_name"),
        F.col("event.team2.name").alias("team2_name"),
        F.col("event.startDate").alias("start_date"),
    )


OUTCOME_FIELDS = ["label", "oddsAmerican", "oddsDecimal", "line"]
NUMBER_FIELDS = {"oddsDecimal", "line"}


def offers_wide(parsed: DataFrame, max_outcomes: int | None = None, max_participants: int | None = None) -> DataFrame:
    """One row per offer with outcome fields spread over indexed columns
    ``outcomes[i]_field`` and participant fields over ``outcomes[i]_participants[j]_field``.

    There are as many of them as the offer with most outcomes and the outcome
    with most participants need (found with one aggregate unless both are
    given), so everything is kept; missing ones are NULL.
    """
    base = offers(parsed)
    if max_outcomes is None or max_participants is None:
        people = F.array_max(F.transform(F.col("offer.outcomes"), lambda o: F.size(_arr(o["participants"]))))
        most = base.agg(F.max(F.size(_arr(F.col("offer.outcomes")))), F.max(people)).first()
        max_outcomes, max_participants = (int(n or 0) for n in most)
    cols = [
        "file_name",
        "offer_ordinal",
        "category_id",
        "subcategory_id",
        "subcategory_name",
        *(F.col(f"offer.{f}").alias(f) for f in ("label", "providerOfferId", "eventId", "eventGroupId", "playerNameIdentifier", "tags")),
        F.size(_arr(F.col("offer.outcomes"))).cast("int").alias("outcome_count"),
    ]
    for i in range(max_outcomes):
        outcome = F.get(F.col("offer.outcomes"), i)
        for f in OUTCOME_FIELDS:
            value = number_or_null(outcome[f]) if f in NUMBER_FIELDS else outcome[f]
            cols.append(value.alias(f"outcomes[{i}]_{f}"))
        for j in range(max_participants):
            person = F.get(outcome["participants"], j)
            cols += [person[f].alias(f"outcomes[{i}]_participants[{j}]_{f}") for f in ("id", "name", "type")]
    return base.select(*cols)


def label_split(parsed: DataFrame) -> DataFrame:
    """Season outcome labels split into side (text before the first space)
    and line (the rest as a number, NULL when not a number)."""
    outs = outcomes(season_feeds(parsed))
    label = F.col("outcome.label")
    has_space = F.instr(label, " ") > 0
    rest = F.substring(label, F.instr(label, " ") + 1, 1 << 30)
    return outs.select(
        "file_name",
        "offer_ordinal",
        "outcome_index",
        label.alias("outcome_label"),
        F.when(has_space, F.substring_index(label, " ", 1)).otherwise(label).alias("side"),
        F.when(has_space, number_or_null(rest)).alias("line"),
    )


def number_or_null(text: Column) -> Column:
    """A decimal number written in plain text, else NULL (never an error)."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def newest_file_per_feed(parsed: DataFrame) -> DataFrame:
    """Per feed, only the parsable file with the greatest 14-digit stamp (then the greatest name), parsed again.

    Spark keeps one body per feed and task before it shuffles, so the payloads are
    read once and only the few newest ones move.
    """
    order = F.struct(filename_stamp(F.col("file_name")), "file_name")
    newest = parsed.groupBy("feed").agg(F.max_by(F.struct("file_name", "body"), order).alias("n"))
    return parsed_only(newest.select("feed", "n.*"))


def season_offer_prices(parsed: DataFrame) -> DataFrame:
    """Season prices: each offer of the newest file per season feed with its
    event's name as the player name, line and prices; offers without an event
    in their file are left out.

    Over and under are the outcomes labelled 'Over ...' and 'Under ...' in
    whatever order; the line is the number after 'Over '.  Odds text is
    normalised (a zero price stays 0 and prices nothing downstream).
    """
    priced = offers_with_events(newest_file_per_feed(season_feeds(parsed)), "feed").where("event is not null")
    outs = F.col("offer.outcomes")
    over = F.get(F.filter(outs, lambda o: o["label"].startswith("Over ")), 0)
    under = F.get(F.filter(outs, lambda o: o["label"].startswith("Under ")), 0)
    return priced.select(
        "feed",
        "file_name",
        "offer_ordinal",
        F.col("event.name").alias("name"),
        F.col("subcategory_name").alias("market"),
        number_or_null(F.substring(over["label"], 6, 1 << 30)).alias("line"),
        odds.parse_american(over["oddsAmerican"]).alias("over_odds"),
        odds.parse_american(under["oddsAmerican"]).alias("under_odds"),
    )


def event_count(doc: Column) -> Column:
    return F.size(_arr(doc["eventGroup"]["events"]))


def offer_count(doc: Column) -> Column:
    return F.size(offer_rows(doc))

"""Declared schemas for the offers fact table and landed payload documents."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns of the append-only offers fact table, in stored order.
OFFERS_SCHEMA = T.StructType(
    [
        T.StructField("subcategory_subcategoryId", T.StringType()),
        T.StructField("subcategory_name", T.StringType()),
        T.StructField("offer_label", T.StringType()),
        T.StructField("offer_providerOfferId", T.StringType()),
        T.StructField("offer_eventId", T.StringType()),
        T.StructField("offer_eventGroupId", T.StringType()),
        T.StructField("offer_playerNameIdentifier", T.StringType()),
        T.StructField("outcome_label", T.StringType()),
        T.StructField("outcome_oddsAmerican", T.StringType()),
        T.StructField("outcome_oddsDecimal", T.DoubleType()),
        T.StructField("outcome_line", T.DoubleType()),
        T.StructField("participant_id", T.StringType()),
        T.StructField("participant_name", T.StringType()),
        T.StructField("participant_type", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)
OFFERS_COLUMNS = [f.name for f in OFFERS_SCHEMA.fields]

# Board rows: one paired over/under price.
BOARD_COLUMNS = [
    "participant_name",
    "subcategory_name",
    "outcome_line",
    "over_odds",
    "under_odds",
    "timestamp",
]

_PARTICIPANT = "struct<id string, name string, type string>"
_OUTCOME = (
    "struct<label string, oddsAmerican string, oddsDecimal string, line string, "
    f"participants array<{_PARTICIPANT}>>"
)
_OFFER = (
    "struct<label string, providerOfferId string, eventId string, eventGroupId string, "
    f"playerNameIdentifier string, tags string, outcomes array<{_OUTCOME}>>"
)
_DESCRIPTOR = (
    "struct<subcategoryId string, name string, "
    f"offerSubcategory struct<name string, offers array<array<{_OFFER}>>>>"
)
_CATEGORY = (
    f"struct<offerCategoryId string, name string, offerSubcategoryDescriptors array<{_DESCRIPTOR}>>"
)
_TEAM = "struct<teamId string, name string>"
_EVENT = (
    f"struct<eventId string, name string, startDate string, team1 {_TEAM}, team2 {_TEAM}, "
    "eventStatus struct<state string, minute string, second string, isClockRunning string>>"
)

# Declared shape of one sportsbook response.  Every single value is text: a JSON
# number or boolean in a text field is read as its own text, so a feed that
# changes a field's type loses nothing.  Numbers are cast where they are used.
PAYLOAD_DDL = (
    "eventGroup struct<eventGroupId string, name string, "
    f"events array<{_EVENT}>, offerCategories array<{_CATEGORY}>>"
)

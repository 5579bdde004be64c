"""The built-in seed list: the 50 US states with their capitals.

Each state appears once, in alphabetical order of state name, numbered from
0; a search of one market picks a position (20 is Massachusetts, searched as
``Boston, MA``). Any DataFrame with the same columns, such as the ``markets``
table, can replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth import schemas

# US states as (name, postal abbreviation, capital), alphabetical by name.
US_STATE_CAPITALS = [
    ("Alabama", "AL", "Montgomery"),
    ("Alaska", "AK", "Juneau"),
    ("Arizona", "AZ", "Phoenix"),
    ("Arkansas", "AR", "Little Rock"),
    ("California", "CA", "Sacramento"),
    ("Colorado", "CO", "Denver"),
    ("Connecticut", "CT", "Hartford"),
    ("Delaware", "DE", "Dover"),
    ("Florida", "FL", "Tallahassee"),
    ("Georgia", "GA", "Atlanta"),
    ("Hawaii", "HI", "Honolulu"),
    ("Idaho", "ID", "Boise"),
    ("Illinois", "IL", "Springfield"),
    ("Indiana", "IN", "Indianapolis"),
    ("Iowa", "IA", "Des Moines"),
    ("Kansas", "KS", "Topeka"),
    ("Kentucky", "KY", "Frankfort"),
    ("Louisiana", "LA", "Baton Rouge"),
    ("Maine", "ME", "Augusta"),
    ("Maryland", "MD", "Annapolis"),
    ("Massachusetts", "MA", "Boston"),
    ("Michigan", "MI", "Lansing"),
    ("Minnesota", "MN", "St. Paul"),
    ("Mississippi", "MS", "Jackson"),
    ("Missouri", "MO", "Jefferson City"),
    ("Montana", "MT", "Helena"),
    ("Nebraska", "NE", "Lincoln"),
    ("Nevada", "NV", "Carson City"),
    ("New Hampshire", "NH", "Concord"),
    ("New Jersey", "NJ", "Trenton"),
    ("New Mexico", "NM", "Santa Fe"),
    ("New York", "NY", "Albany"),
    ("North Carolina", "NC", "Raleigh"),
    ("North Dakota", "ND", "Bismarck"),
    ("Ohio", "OH", "Columbus"),
    ("Oklahoma", "OK", "Oklahoma City"),
    ("Oregon", "OR", "Salem"),
    ("Pennsylvania", "PA", "Harrisburg"),
    ("Rhode Island", "RI", "Providence"),
    ("South Carolina", "SC", "Columbia"),
    ("South Dakota", "SD", "Pierre"),
    ("Tennessee", "TN", "Nashville"),
    ("Texas", "TX", "Austin"),
    ("Utah", "UT", "Salt Lake City"),
    ("Vermont", "VT", "Montpelier"),
    ("Virginia", "VA", "Richmond"),
    ("Washington", "WA", "Olympia"),
    ("West Virginia", "WV", "Charleston"),
    ("Wisconsin", "WI", "Madison"),
    ("Wyoming", "WY", "Cheyenne"),
]


def seed_states(spark: SparkSession) -> DataFrame:
    """The built-in seed list as ``seed_idx, name, abbreviation, capital``."""
    rows = [(i, *state) for i, state in enumerate(US_STATE_CAPITALS)]
    return spark.createDataFrame(rows, schemas.MARKETS)

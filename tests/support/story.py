"""CSV inputs and expected history for a multi-day load scenario. All data is synthetic."""

from starloom import Lake
from starloom.sports import ATHLETES, GAMES, RESULTS
from tests.support.rows import day, land_csv

ATHLETE_FILES = {
    1: [
        "1,Ada,F,1990,170,60",
        "2,Bo,M,1991,182,80",
        "3,Cy,M,1992,165,55",
        "x,Nobody,,,,",
    ],
    4: ["1,Ada,F,1990,170,62", "2,Bo Lind,M,1991,182,80", "4,Di,F,1993,175,70"],
    7: [
        "1,Ada,F,1990,170.0,60.0",
        "2,Bo,M,1991,182.0,80.0",
        *["3,Cy,M,1992,165,56"] * 2,
    ],
}
GAMES_FILES = {
    2: ["2020,Winter,Oslo", " 2020 ,Winter, Oslo", "2021,,Graz"],
    5: ["2020,Winter,Oslo", "2021,Summer,Graz"],
}
RESULT_FILES = {
    3: [
        "1,2020,Winter,Oslo,Luge,Single,Gold",
        "2,2020,Winter,Oslo,Luge,Double,Silver",
        "3,2020,Winter,Oslo,Luge,Relay,",
        "4,2021,Summer,Graz,Judo,Open,Bronze",
    ],
    6: [
        "1,2020,Winter,Oslo,Luge,Single,Gold",
        "2,2020,Winter,Oslo,Luge,Double,Gold",
        "4,2021,Summer,Graz,Judo,Open,Bronze",
    ],
}

# Athlete ID, weight, and the 1-based indexes of the athlete files that open and close each version.
EXPECTED_VERSIONS = [
    (1, 60.0, 1, 2),
    (1, 62.0, 2, 3),
    (1, 60.0, 3, None),
    (2, 80.0, 1, None),
    (3, 55.0, 1, 3),
    (3, 56.0, 3, None),
    (4, 70.0, 2, None),
]
VERSION_COLUMNS = (
    "athlete_id",
    "weight",
    "effective_from",
    "effective_to",
    "is_current",
)


def land_daily_files(lake: Lake, *days: int) -> None:
    """Write the CSV files for the given days to the raw folder."""
    for feed, files in (
        (ATHLETES, ATHLETE_FILES),
        (GAMES, GAMES_FILES),
        (RESULTS, RESULT_FILES),
    ):
        for day_of_month in files.keys() & set(days):
            land_csv(lake, feed, day(day_of_month), *files[day_of_month])


def get_expected_versions(*timestamps) -> list[tuple]:
    """Return the final SCD2 history, given the effective timestamps of the three athlete files."""
    return [
        (
            athlete_id,
            weight,
            timestamps[start - 1],
            end and timestamps[end - 1],
            end is None,
        )
        for athlete_id, weight, start, end in EXPECTED_VERSIONS
    ]

"""The sports-results warehouse: three feeds and the star schema they populate."""

from starloom.model import Dimension, Fact, Feed, HistoryDimension

ATHLETES = Feed(
    name="athletes",
    columns={
        "athlete_id": "bigint",
        "full_name": "string",
        "sex": "string",
        "birth_year": "int",
        "height": "double",
        "weight": "double",
    },
    keys=("athlete_id",),
)
GAMES = Feed(
    name="games",
    columns={"year": "int", "season": "string", "city": "string"},
    keys=("year", "season", "city"),
)
RESULTS = Feed(
    name="results",
    columns={
        "athlete_id": "bigint",
        **GAMES.columns,
        "sport": "string",
        "event": "string",
        "medal": "string",
    },
    keys=(*ATHLETES.keys, *GAMES.keys),
)
FEEDS = (ATHLETES, GAMES, RESULTS)

DIM_ATHLETE = HistoryDimension(
    name="dim_athlete",
    surrogate_key="athlete_sk",
    feed=ATHLETES,
    tracked=("height", "weight"),
    precedence=("weight", "height", "birth_year", "full_name", "sex"),
    null_as=-1.0,
)
DIM_GAMES = Dimension(name="dim_games", surrogate_key="games_sk", feed=GAMES)
FACT_RESULTS = Fact(
    name="fact_results",
    feed=RESULTS,
    dimensions=(DIM_ATHLETE, DIM_GAMES),
    details=("sport", "event"),
    values=("medal",),
    partition_by="games_sk",
)

# Denormalized result columns for BI tools: the athlete as of load time, the games and the outcome.
WIDE_RESULT_COLUMNS = (
    *ATHLETES.columns,
    "is_current",
    *GAMES.columns,
    *FACT_RESULTS.details,
    *FACT_RESULTS.values,
    "load_ts",
)

# Key columns of a contest: one sport and event at one edition of the games.
CONTEST = ("games_sk", "sport", "event")

# The `medal` values that count as medals, highest rank first.
MEDALS = ("Gold", "Silver", "Bronze")

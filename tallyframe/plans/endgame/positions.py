"""Compute triangle areas from board positions and derive regression targets from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.types import StructType

from tallyframe.functions.aggregates import pearson
from tallyframe.functions.categories import ordinal_code
from tallyframe.functions.columns import all_of
from tallyframe.functions.geometry import distance, triangle_area
from tallyframe.functions.metrics import rmse
from tallyframe.operators.nearest import nearest_value_join
from tallyframe.operators.ordering import levels_by_first_appearance, with_row_numbers
from tallyframe.operators.reshaping import with_columns_no_pushdown
from tallyframe.sources.csv_files import read_csv
from tallyframe.sources.tables import ENDGAME_POSITIONS

# Chessboard files in coordinate order, starting at 1. The board has the same number of ranks.
FILES = ("a", "b", "c", "d", "e", "f", "g", "h")
# Outcomes included in the analysis, indexed by the number of moves white needs to win.
QUICK_WINS = ("zero", "one", "two", "three", "four")
# Minimum number of moves to win for a position to be assigned a target.
FIRST_MATCHED_MOVES = 2

COORDINATE_COLUMNS = {
    piece: (f"{piece}_x", f"{piece}_rank") for piece in ("wking", "wrook", "bking")
}
TRIANGLE_SIDES = {
    f"dist_{a}_{b}": (a, b)
    for a, b in (("wrook", "wking"), ("wking", "bking"), ("bking", "wrook"))
}


def read_position_files(
    spark: SparkSession, path: str, *, line_breaks: bool = False, crlf: bool = True
) -> DataFrame:
    """Read headerless position CSVs: each piece's file and rank, then the outcome. See `read_csv` for options."""
    csv_schema = StructType(ENDGAME_POSITIONS.schema.fields[1:])
    return read_csv(
        spark, path, csv_schema, header=False, line_breaks=line_breaks, crlf=crlf
    )


def count_quick_wins(positions: DataFrame) -> DataFrame:
    """Return the distinct rows where white wins within four moves, with their occurrence count `n`."""
    quick_wins = positions.filter(col("outcome").isin(*QUICK_WINS))
    return quick_wins.groupBy(*positions.columns).agg(count("*").alias("n"))


def build_triangles(positions: DataFrame) -> DataFrame:
    """Filter to quick wins with pieces on valid, non-collinear squares, and add coordinates, `moves` and `area`."""
    has_valid_ranks = all_of(
        col(rank).between(1, len(FILES)) for _, rank in COORDINATE_COLUMNS.values()
    )
    encoded_cols = {
        x: ordinal_code(f"{piece}_file", FILES, first=1)
        for piece, (x, _) in COORDINATE_COLUMNS.items()
    }
    encoded_cols["moves"] = ordinal_code("outcome", QUICK_WINS)
    encoded_df = with_columns_no_pushdown(
        positions.filter(col("outcome").isin(*QUICK_WINS) & has_valid_ranks),
        encoded_cols,
    )
    return encoded_df.withColumn(
        "area", triangle_area(*COORDINATE_COLUMNS.values())
    ).filter(col("area") > 0)


def with_distances(triangles: DataFrame) -> DataFrame:
    """Add a length column for each side in `TRIANGLE_SIDES`."""
    return triangles.withColumns(
        {
            name: distance(COORDINATE_COLUMNS[a], COORDINATE_COLUMNS[b])
            for name, (a, b) in TRIANGLE_SIDES.items()
        }
    )


def join_nearest_next_move(
    df: DataFrame, positions: DataFrame, value_col: str
) -> DataFrame:
    """Add `match_key` and `match_value` from the triangle one move closer to the win with area nearest `value_col`."""
    moves = col("moves") + 1
    candidates = (
        build_triangles(positions)
        .filter(moves.between(FIRST_MATCHED_MOVES, len(QUICK_WINS) - 1))
        .select("position_id", moves.alias("moves"), col("area").alias(value_col))
    )
    with_moves = df.withColumn("moves", ordinal_code("outcome", QUICK_WINS))
    return nearest_value_join(
        with_moves, candidates, value_col, key="position_id", by=["moves"]
    ).drop("moves")


def match_targets(positions: DataFrame) -> DataFrame:
    """Return each triangle with the `match_id` and area (`target`) of its nearest match one move closer to the win."""
    matched = join_nearest_next_move(
        build_triangles(positions).select("position_id", "outcome", "area"),
        positions,
        "area",
    )
    return matched.withColumnsRenamed(
        {"match_key": "match_id", "match_value": "target"}
    )


def build_regression_cases(positions: DataFrame) -> DataFrame:
    """Return the triangles with a non-null target."""
    return match_targets(positions).filter(isnotnull("target"))


def endgame_outcome_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the outcomes by first appearance in the source file, each with its preceding outcome."""
    levels = levels_by_first_appearance(
        ENDGAME_POSITIONS.read(spark, data_dir), "outcome", "position_id"
    )
    return levels.select(
        col("level").alias("outcome"),
        col("first_key").alias("first_position_id"),
        "n",
        col("level_no").cast("int").alias("class_no"),
        col("previous_level").alias("previous_outcome"),
    )


def endgame_triangle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid quick wins with a zero-based row index, file coordinates, piece distances and triangle area."""
    positions = ENDGAME_POSITIONS.read(spark, data_dir)
    x_cols = (x for x, _ in COORDINATE_COLUMNS.values())
    numbered = with_row_numbers(
        build_triangles(positions),
        ["position_id"],
        "row_index",
        first=0,
        n_rows=positions.count(),
    )
    return with_distances(numbered).select(
        "position_id", "row_index", "outcome", *x_cols, *TRIANGLE_SIDES, "area"
    )


def endgame_nearest_area_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid quick win with its match and target. Both are null for wins in zero or one moves."""
    return match_targets(ENDGAME_POSITIONS.read(spark, data_dir))


def compute_target_metrics(cases: DataFrame) -> DataFrame:
    """Compute the count `n`, correlation `r` and `rmse` of area versus target, per outcome and overall ('all')."""
    return (
        cases.rollup("outcome")
        .agg(
            count("*").alias("n"),
            pearson("area", "target").alias("r"),
            rmse("target", "area").alias("rmse"),
        )
        .fillna("all", "outcome")
    )


def endgame_target_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between areas and targets. The RMSE of predicting no change is the regression baseline."""
    return compute_target_metrics(
        build_regression_cases(ENDGAME_POSITIONS.read(spark, data_dir))
    )


def endgame_target_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data: each distinct (area, target) pair with its count `n`."""
    cases = build_regression_cases(ENDGAME_POSITIONS.read(spark, data_dir))
    return cases.groupBy("area", "target").agg(count("*").alias("n"))

"""Map coordinates to H3 cells using only native Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.functions.geo import has_valid_coordinates, to_cartesian
from roadrate.functions.icosahedron import base_cells, faces
from roadrate.functions.numbers import sum_columns, double_array_literal, or_zero
from roadrate.session import create_local_df

RESOLUTION = 8
FINEST_RESOLUTION = 15

ColumnPair = tuple[Column, Column]


def get_distinct_h3_cells(points: DataFrame, resolution: int = RESOLUTION) -> DataFrame:
    """Return the distinct H3 cell ids, as `h3_cell`, of points with a valid `lat` and `lon`.

    Points are projected to lattice coordinates on the nearest icosahedron face and deduplicated, so
    the more expensive id encoding runs once per distinct coordinate.
    """
    if not 0 <= resolution <= FINEST_RESOLUTION:
        raise ValueError(f"The resolution must lie between 0 and {FINEST_RESOLUTION}.")
    face_coords = _project_to_face_coords(
        points.filter(has_valid_coordinates()), resolution
    ).distinct()
    return _encode_cell_ids(face_coords, resolution).distinct()


def _project_to_face_coords(points: DataFrame, resolution: int) -> DataFrame:
    """Project each point onto its nearest `face` and snap it to the nearest cell centre (`i`, `j`)."""

    def dot(vector) -> Column:
        return sum_columns(
            F.col(axis) * component for axis, component in zip("xyz", vector)
        )

    matrices = F.array([double_array_literal(face.projection()) for face in faces()])
    scale, projected_i, projected_j = (
        dot(F.col("matrix")[offset + k] for k in range(3)) for offset in (0, 3, 6)
    )
    grid_scale = 7 ** (resolution // 2)
    planar_coords = (
        points.select(
            [
                or_zero(value).alias(axis)
                for axis, value in zip("xyz", to_cartesian("lat", "lon"))
            ]
        )
        .withColumn(
            "closeness", F.array([dot(face.centre.tolist()) for face in faces()])
        )
        .withColumn(
            "face",
            (F.array_position("closeness", F.array_max("closeness")) - 1).cast("int"),
        )
        .withColumn("matrix", matrices[F.col("face")])
        .select(
            "face",
            (grid_scale * projected_i / scale).alias("i"),
            (grid_scale * projected_j / scale).alias("j"),
        )
    )
    i, j = F.col("i"), F.col("j")
    if resolution % 2:
        i, j = _to_child_coords(i, j, resolution)
    # Hex rounding: three sets of parallel lines divide the plane into triangles, six around each cell centre.
    diagonal_index = F.floor(i + j)
    return planar_coords.select(
        "face",
        F.ceil((diagonal_index + F.floor(2 * i - j)) / 3).alias("i"),
        F.ceil((diagonal_index + F.floor(2 * j - i)) / 3).alias("j"),
    )


def _encode_cell_ids(face_coords: DataFrame, resolution: int) -> DataFrame:
    """Encode H3 ids by traversing up to each base cell and recording the child digit (0-6) at every level."""

    def step_to_parent(child: Column, level: Column) -> Column:
        i, j = _to_parent_coords(child["i"], child["j"], level)
        centre_i, centre_j = _to_child_coords(i, j, level)
        digit = F.pmod(
            4 * (child["i"] - centre_i) + 2 * (child["j"] - centre_j), F.lit(7)
        )
        return F.struct(
            i.alias("i"),
            j.alias("j"),
            F.array_prepend(child["digits"], digit).alias("digits"),
        )

    levels = F.lit(list(range(resolution, 0, -1))).cast("array<int>")
    initial_state = F.struct("i", "j", F.array().cast("array<bigint>").alias("digits"))
    base_coords = face_coords.select(
        "face", F.inline(F.array(F.aggregate(levels, initial_state, step_to_parent)))
    )

    # Small enough to broadcast: 16 rows for each of the 20 faces.
    base_cell_lookup = create_local_df(
        face_coords.sparkSession,
        base_cells(),
        "face int, i bigint, j bigint, base_cell bigint, multipliers array<int>",
    )
    first_nonzero_digit = or_zero(F.get(F.array_remove("digits", 0), 0)).cast("int")
    # H3 bit layout, most significant first: mode 1, resolution, base cell, and 15 digits padded with 7s.
    header = (1 << 14) + (resolution << 7) + F.col("base_cell")
    unpadded_id = F.aggregate(
        "digits", header, lambda acc, digit: 8 * acc + digit * F.col("turn") % 7
    )
    cell_id = (unpadded_id + 1) * 8 ** (FINEST_RESOLUTION - resolution) - 1
    # Every row matches a base cell. An inner join would add null checks that recompute the geometry for every point.
    return (
        base_coords.join(F.broadcast(base_cell_lookup), ["face", "i", "j"], "left")
        .withColumn("turn", F.col("multipliers")[first_nonzero_digit])
        .select(F.lower(F.hex(cell_id)).alias("h3_cell"))
    )


def _to_child_coords(i: Column, j: Column, level: Column | int) -> ColumnPair:
    """Convert parent coordinates to the lattice at `level`. The rotation direction alternates between levels."""
    parity = level % 2
    return (3 - parity) * i + (2 * parity - 1) * j, (1 - 2 * parity) * i + (
        2 + parity
    ) * j


def _to_parent_coords(i: Column, j: Column, level: Column) -> ColumnPair:
    """Return the nearest parent cell centre. Two consecutive levels scale by 7 with no net rotation."""
    return tuple(
        F.floor(value / 7 + 0.5) for value in _to_child_coords(i, j, level + 1)
    )

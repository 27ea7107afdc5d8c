import numpy as np
import pandas as pd
import pytest

from roadrate.functions.icosahedron import faces
from roadrate.jobs.areas import area_hex_cells
from roadrate.operators.hexagons import get_distinct_h3_cells
from roadrate.sources.runs import get_current_run
from tests.support import NAN, data_dir, rows

# Coordinates and cell IDs taken from the H3 documentation and its bindings' examples.
KNOWN_CELLS = [
    (37.3615593, -122.0553238, 5, "85283473fffffff"),
    (37.3615593, -122.0553238, 7, "87283472bffffff"),
    (37.7752702151959, -122.418307270836, 9, "8928308280fffff"),
    (37.769377, -122.388903, 9, "89283082e73ffff"),
    (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
    (20.0, 123.0, 2, "824b9ffffffffff"),
    (45.0, 40.0, 2, "822d57fffffffff"),
    (0.0, 0.0, 0, "8075fffffffffff"),
    (0.0, 0.0, 8, "88754e6499fffff"),
]
PENTAGONS = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}


def cells(spark, coordinates, resolution: int) -> list[str]:
    points_df = spark.createDataFrame(pd.DataFrame(coordinates, columns=["lat", "lon"]))
    return [cell for (cell,) in rows(get_distinct_h3_cells(points_df, resolution))]


def vectors_to_lat_lon(vectors) -> np.ndarray:
    x, y, z = np.asarray(vectors).T
    return np.degrees(
        np.column_stack([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    )


def base_cell(cell: str) -> int:
    return int(cell, 16) >> 45 & 127


@pytest.mark.parametrize(("lat", "lon", "resolution", "expected"), KNOWN_CELLS)
def test_known_coordinates_map_to_standard_h3_ids(
    spark, lat, lon, resolution, expected
):
    assert cells(spark, [(lat, lon)], resolution) == [expected]


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_global_sample_yields_exactly_the_standard_h3_cells(spark, resolution):
    cell_ids = cells(
        spark,
        vectors_to_lat_lon(np.random.default_rng(1).normal(size=(150_000, 3))),
        resolution,
    )
    assert len(cell_ids) == 2 + 120 * 7**resolution
    pentagon_digits = [
        f"{int(cell, 16) % 8**15:015o}"
        for cell in cell_ids
        if base_cell(cell) in PENTAGONS
    ]
    assert not any(digits.lstrip("0").startswith("1") for digits in pentagon_digits)


def test_icosahedron_vertices_map_to_twelve_pentagons(spark):
    vertices = vectors_to_lat_lon([face.point(2, 0) for face in faces()])
    assert sorted(map(base_cell, cells(spark, vertices, 8))) == sorted(PENTAGONS)


def test_cell_ids_are_consistent_across_face_edges(spark):
    edges = [((2, 0), (0, 2)), ((0, 2), (-2, -2)), ((-2, -2), (2, 0))]
    n_steps = 2 * 7**4
    centres = [
        (face, np.add(start, np.subtract(end, start) * step / n_steps))
        for face in faces()
        for start, end in edges
        for step in range(0, n_steps + 1, 49)
    ]
    perturbed_points = [
        face.point(*(centre * scale))
        for face, centre in centres
        for scale in (1 - 1e-5, 1 + 1e-5)
    ]
    assert len(cells(spark, vectors_to_lat_lon(perturbed_points), 8)) == 12 + 30 * 97


def test_invalid_coordinates_are_skipped(spark):
    assert cells(
        spark, [(NAN, 1.0), (95.0, 1.0), (1.0, -999.0), (0.0, 0.0), (0.0, 0.0)], 8
    ) == ["88754e6499fffff"]


def test_area_hex_cells_writes_distinct_cells(spark, tmp_path):
    cell_rows = rows(area_hex_cells(spark, data_dir("sf0.001"), str(tmp_path)))
    assert cell_rows == rows(get_current_run(spark, str(tmp_path)).read("cells"))
    assert len(set(cell_rows)) == len(cell_rows) > 10
    assert all(cell.startswith("88") and len(cell) == 15 for (cell,) in cell_rows)

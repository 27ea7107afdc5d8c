"""Base geometry of the H3 hexagonal grid: 20 icosahedron faces and their 122 base cells.

Each face uses (i, j) coordinates along two axes 120 degrees apart. The face's three
vertices lie at (2, 0), (0, 2) and (-2, -2), and base cells lie at integer coordinates.
"""

import math
from functools import cache
from typing import NamedTuple

import numpy as np

# H3's orientation: latitude and longitude of face 0's centre, and the azimuth of its i axis, in radians.
FACE_LAT = 0.803582649718989942
FACE_LON = 1.248397419617396099
FACE_AZIMUTH = 5.619958268523939882

# The six neighbour offsets, counter-clockwise, mapped to their H3 digits. A pentagon has five,
# listed starting with the direction that points into its home face.
STEP_DIGITS = {(1, 0): 4, (1, 1): 6, (0, 1): 2, (-1, 0): 3, (-1, -1): 1, (0, -1): 5}
PENTAGON_DIGITS = (3, 5, 4, 6, 2)

_STEP_LENGTH = (3 - math.sqrt(5)) / 2
_INNER_OFFSETS = ((0, 0), (1, 0), (0, 1), (-1, -1))
_CORNER_OFFSETS = ((2, 0), (0, 2), (-2, -2))
_OUTER_OFFSETS = ((2, 1), (1, 2), (-1, 1), (-2, -1), (-1, -2), (1, -1))


class Face(NamedTuple):
    """A face's tangent plane, and the coordinates of the base cells that use it as their home face."""

    centre: np.ndarray
    i_axis: np.ndarray
    home_cells: tuple

    @property
    def j_axis(self) -> np.ndarray:
        return _rotate(self.i_axis, self.centre, math.tau / 3)

    def point(self, i: float, j: float) -> np.ndarray:
        return _normalize(self.centre + i * self.i_axis + j * self.j_axis)

    def projection(self) -> list[float]:
        """Return the row-major 3x3 matrix that maps a 3D point to a multiple of (1, i, j)."""
        return (
            np.linalg.inv(np.column_stack([self.centre, self.i_axis, self.j_axis]))
            .ravel()
            .tolist()
        )


@cache
def faces() -> list[Face]:
    """Build the 20 faces: five around each pole and ten in the middle band. Each i axis points at its face's apex."""
    centre = np.array(
        [math.cos(FACE_LON), math.sin(FACE_LON), math.tan(FACE_LAT)]
    ) * math.cos(FACE_LAT)
    north = _normalize(np.array([0, 0, 1]) - centre[2] * centre)
    first_face = Face(centre, _STEP_LENGTH * _rotate(north, centre, -FACE_AZIMUTH), ())
    pole = first_face.point(2, 0)
    edge_midpoint = first_face.point(-1, 0)

    all_faces = []
    for sector in range(5):
        polar = _rotate(np.array(first_face[:2]), pole, sector * math.tau / 5)
        equatorial = _rotate(
            _rotate(np.array(first_face[:2]), edge_midpoint, math.pi),
            pole,
            sector * math.tau / 5,
        )
        all_faces += [
            Face(*polar, (*_INNER_OFFSETS, (1, 1), (-1, 0), *[(2, 0)] * (sector == 0))),
            Face(*equatorial, (*_INNER_OFFSETS, (0, -1), (2, 0))),
            Face(*-equatorial, (*_INNER_OFFSETS, (1, 1), (2, 0))),
            Face(
                *-polar, (*_INNER_OFFSETS, (0, -1), (-1, 0), *[(2, 0)] * (sector == 2))
            ),
        ]
    return all_faces


@cache
def base_cells() -> list[tuple[int, int, int, int, list[int]]]:
    """Return (face, i, j, base cell number, digit multipliers) for every position on or adjacent to each face.

    Base cells are numbered from north to south. Multiplying digits modulo 7 rotates them from the
    face's coordinate system to the cell's. There is one multiplier per value of the leading non-zero
    digit, because the rotation around a pentagon depends on that digit.
    """
    home_cells = [
        (face.point(*position), face)
        for face in faces()
        for position in face.home_cells
    ]
    home_cells.sort(key=lambda cell: -cell[0][2])
    centres = np.array([centre for centre, _ in home_cells])
    digits = list(STEP_DIGITS.values())

    lookup_table = []
    for face_index, face in enumerate(faces()):
        for i, j in ((0, 0), *STEP_DIGITS, *_CORNER_OFFSETS, *_OUTER_OFFSETS):
            base_cell = int(np.argmax(centres @ face.point(i, j)))
            centre, home_face = home_cells[base_cell]
            if (i, j) in _CORNER_OFFSETS:
                rotations, inward_index = _count_rotation_steps(
                    home_face.centre, face.centre, centre, 5
                ), digits.index(STEP_DIGITS[-i // 2, -j // 2])
                digit_map = {
                    digits[(inward_index + offset) % 6]: PENTAGON_DIGITS[
                        (rotations + offset) % 5
                    ]
                    for offset in (-1, 0, 1)
                }
            else:
                rotations = _count_rotation_steps(
                    home_face.i_axis, face.i_axis, centre, 6
                )
                digit_map = {
                    digit: digits[(index + rotations) % 6]
                    for index, digit in enumerate(digits)
                }
            multipliers = [
                digit_map[digit] * pow(digit, -1, 7) % 7 if digit in digit_map else 1
                for digit in range(7)
            ]
            lookup_table.append((face_index, i, j, base_cell, multipliers))
    return lookup_table


def _normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def _rotate(vectors: np.ndarray, axis: np.ndarray, angle: float) -> np.ndarray:
    projection = np.multiply.outer(vectors @ axis, axis)
    return (
        projection
        + (vectors - projection) * math.cos(angle)
        + np.cross(axis, vectors) * math.sin(angle)
    )


def _count_rotation_steps(
    start: np.ndarray, end: np.ndarray, axis: np.ndarray, steps_per_turn: int
) -> int:
    """Return the signed angle from `start` to `end` around `axis`, rounded to a whole number of steps."""
    angle = math.atan2(
        axis @ np.cross(start, end), start @ end - (start @ axis) * (end @ axis)
    )
    return round(angle / math.tau * steps_per_turn)

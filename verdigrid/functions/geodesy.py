"""Map projections on NumPy arrays, used for resampling on executors.

UTM uses Krüger's series to sixth order (Karney 2011, "Transverse Mercator with an accuracy of
a few nanometers"). :mod:`verdigrid.functions.crs` provides the same projections as SQL expressions.
"""

import math

import numpy as np

EPSG_WGS84 = 4326
EPSG_WEB_MERCATOR = 3857

EARTH_RADIUS = 6378137.0
EQUATOR_METRES = 40075016.686
MAX_MERCATOR_LAT = 85.0511
FALSE_EASTING = 500_000.0
FALSE_NORTHING_SOUTH = 10_000_000.0

_FLATTENING = 1 / 298.257223563
_THIRD_FLATTENING = _FLATTENING / (2 - _FLATTENING)
ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))
UTM_RADIUS = (
    0.9996
    * EARTH_RADIUS
    / (1 + _THIRD_FLATTENING)
    * (
        1
        + _THIRD_FLATTENING**2 / 4
        + _THIRD_FLATTENING**4 / 64
        + _THIRD_FLATTENING**6 / 256
    )
)


def _compute_series_coefficients(*polynomials: tuple[float, ...]) -> tuple[float, ...]:
    """Evaluate polynomials in the third flattening, where the k-th polynomial starts at power k."""
    return tuple(
        sum(c * _THIRD_FLATTENING**power for power, c in enumerate(poly, k))
        for k, poly in enumerate(polynomials, 1)
    )


# Coefficients of sin(2kz), k = 1..6: sphere to ellipsoid, its inverse, and conformal to geodetic latitude.
FORWARD_SERIES = _compute_series_coefficients(
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (49561 / 161280, -179 / 168, 6601661 / 7257600),
    (34729 / 80640, -3418889 / 1995840),
    (212378941 / 319334400,),
)
INVERSE_SERIES = _compute_series_coefficients(
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360, 81 / 512, -96199 / 604800),
    (-1 / 48, -1 / 15, 437 / 1440, -46 / 105, 1118711 / 3870720),
    (-17 / 480, 37 / 840, 209 / 4480, -5569 / 90720),
    (-4397 / 161280, 11 / 504, 830251 / 7257600),
    (-4583 / 161280, 108847 / 3991680),
    (-20648693 / 638668800,),
)
LATITUDE_SERIES = _compute_series_coefficients(
    (2, -2 / 3, -2, 116 / 45, 26 / 45, -2854 / 675),
    (7 / 3, -8 / 5, -227 / 45, 2704 / 315, 2323 / 945),
    (56 / 15, -136 / 35, -1262 / 105, 73814 / 2835),
    (4279 / 630, -332 / 35, -399572 / 14175),
    (4174 / 315, -144838 / 6237),
    (601676 / 22275,),
)

Coordinates = tuple[np.ndarray, np.ndarray]


def is_supported_epsg(epsg: int) -> bool:
    """Check whether ``epsg`` is WGS84 latitude/longitude, Web Mercator or a WGS84 UTM zone."""
    return (
        epsg in (EPSG_WGS84, EPSG_WEB_MERCATOR)
        or 32601 <= epsg <= 32660
        or 32701 <= epsg <= 32760
    )


def transform(
    x: np.ndarray, y: np.ndarray, source_epsg: int, target_epsg: int
) -> Coordinates:
    """Reproject points from one CRS to another. ``x`` and ``y`` may have any broadcast-compatible shapes."""
    if source_epsg == target_epsg:
        return x, y
    return _project(*_unproject(x, y, source_epsg), target_epsg)


def _add_sine_series(angle: np.ndarray, coefficients: tuple[float, ...]) -> np.ndarray:
    """Return ``angle`` plus the sum of ``c_k * sin(2k * angle)`` for k >= 1, using Clenshaw's recurrence."""
    phase = np.exp(2j * angle)
    inverse_phase = 1 / phase
    twice_cosine = phase + inverse_phase
    current, previous = 0.0, 0.0
    for coefficient in reversed(coefficients):
        current, previous = twice_cosine * current - previous + coefficient, current
    return angle + current * (inverse_phase - phase) * 0.5j


def _zone_origin(epsg: int) -> tuple[float, float]:
    return epsg % 100 * 6.0 - 183.0, FALSE_NORTHING_SOUTH if epsg > 32700 else 0.0


def _project(lng: np.ndarray, lat: np.ndarray, epsg: int) -> Coordinates:
    if epsg == EPSG_WGS84:
        return lng, lat
    phi = np.radians(lat)
    if epsg == EPSG_WEB_MERCATOR:
        return EARTH_RADIUS * np.radians(lng), EARTH_RADIUS * np.arcsinh(np.tan(phi))
    meridian, false_northing = _zone_origin(epsg)
    lam = np.radians(lng - meridian)
    tau = np.sinh(
        np.arcsinh(np.tan(phi)) - ECCENTRICITY * np.arctanh(ECCENTRICITY * np.sin(phi))
    )
    spherical = np.arctan2(tau, np.cos(lam)) + 1j * np.arctanh(
        np.sin(lam) / np.hypot(1, tau)
    )
    projected = UTM_RADIUS * _add_sine_series(spherical, FORWARD_SERIES)
    return FALSE_EASTING + projected.imag, false_northing + projected.real


def _unproject(x: np.ndarray, y: np.ndarray, epsg: int) -> Coordinates:
    if epsg == EPSG_WGS84:
        return x, y
    if epsg == EPSG_WEB_MERCATOR:
        return np.degrees(x / EARTH_RADIUS), np.degrees(
            np.arctan(np.sinh(y / EARTH_RADIUS))
        )
    meridian, false_northing = _zone_origin(epsg)
    spherical = _add_sine_series(
        (y - false_northing + 1j * (x - FALSE_EASTING)) / UTM_RADIUS, INVERSE_SERIES
    )
    xi, eta = spherical.real, spherical.imag
    lat = _add_sine_series(np.arcsin(np.sin(xi) / np.cosh(eta)), LATITUDE_SERIES).real
    return meridian + np.degrees(np.arctan2(np.sinh(eta), np.cos(xi))), np.degrees(lat)

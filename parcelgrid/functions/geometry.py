"""Ring geometry as JVM-side Column expressions.

A polygon layer stores ``rings`` as ``array<array<array<double>>>``: a flat list
of rings, each a list of ``[x, y]`` points.  Every function here works on that
column with Spark's higher-order array functions, so it runs inside the
executor JVM with no Python round trip.  Rings are read as closed: the edge from
the last point back to the first is always implied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def points(rings: Column | str) -> Column:
    """All points of all rings, in order."""
    return F.flatten(_col(rings))


def n_rings(rings: Column | str) -> Column:
    """Number of rings; 0 for a null or empty list."""
    r = _col(rings)
    return F.when(r.isNull(), F.lit(0)).otherwise(F.size(r)).cast("int")


def n_points(rings: Column | str) -> Column:
    """Number of points over all rings, closing points included; 0 when none."""
    r = _col(rings)
    return F.coalesce(F.aggregate(r, F.lit(0), lambda acc, ring: acc + F.size(ring)), F.lit(0)).cast("int")


def x_min(rings: Column | str) -> Column:
    return F.array_min(F.transform(points(rings), lambda p: p[0]))


def x_max(rings: Column | str) -> Column:
    return F.array_max(F.transform(points(rings), lambda p: p[0]))


def y_min(rings: Column | str) -> Column:
    return F.array_min(F.transform(points(rings), lambda p: p[1]))


def y_max(rings: Column | str) -> Column:
    return F.array_max(F.transform(points(rings), lambda p: p[1]))


def in_lonlat_range(rings: Column | str) -> Column:
    """True when every point has -180 <= x <= 180 and -90 <= y <= 90."""
    return F.forall(points(rings), lambda p: p[0].between(-180.0, 180.0) & p[1].between(-90.0, 90.0))


def signed_area(ring: Column) -> Column:
    """Shoelace area of one ring read as closed, positive when anticlockwise (y up).

    Coordinates are taken relative to the ring's first point, which keeps the
    products small and the sum precise for rings far from the origin.
    """
    n = F.size(ring)
    x0 = ring[0][0]
    y0 = ring[0][1]

    def term(acc, i):
        a = ring[i]
        b = ring[(i + 1) % n]
        return acc + ((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0))

    total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), term)
    return F.when(n < 3, F.lit(0.0)).otherwise(total * 0.5)


# Ellipsoid of coordinate system 4610: semi-major axis in metres and flattening.
SEMI_MAJOR_AXIS, FLATTENING = 6378140.0, 1 / 298.257


def surface_area(ring: Column) -> Column:
    """Ellipsoidal area in square metres of one ring of longitudes and latitudes, positive when anticlockwise.

    Edges are straight in longitude and latitude.  The surface between the
    equator and an edge is the edge's longitude span times the mean, along the
    edge, of the surface below one radian of a parallel.
    """
    e2 = FLATTENING * (2 - FLATTENING)

    def below(latitude):
        s = F.sin(F.radians(latitude))
        q = e2 * s * s
        return s * (1 + q * (2 / 3 + q * (3 / 5 + q * (4 / 7 + q * (5 / 9)))))

    n = F.size(ring)

    def term(acc, i):
        a, b = ring[i], ring[(i + 1) % n]
        middle, reach = (a[1] + b[1]) / 2, (b[1] - a[1]) / 2 * 0.6**0.5
        # Gauss-Legendre quadrature with three points.
        mean = (5 * below(middle - reach) + 8 * below(middle) + 5 * below(middle + reach)) / 18
        return acc + F.radians(a[0] - b[0]) * mean

    total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), term)
    return F.when(n < 3, F.lit(0.0)).otherwise(total * (SEMI_MAJOR_AXIS**2 * (1 - e2)))


def is_flat(ring: Column) -> Column:
    """True when all points of the ring share one x or all share one y."""
    xs = F.transform(ring, lambda p: p[0])
    ys = F.transform(ring, lambda p: p[1])
    return (F.array_min(xs) == F.array_max(xs)) | (F.array_min(ys) == F.array_max(ys))


def is_unclosed(ring: Column) -> Column:
    """True when the ring's last point differs from its first."""
    return (F.size(ring) > 0) & ~((F.element_at(ring, 1)[0] == F.element_at(ring, -1)[0])
                                  & (F.element_at(ring, 1)[1] == F.element_at(ring, -1)[1]))


def has_repeated_point(ring: Column) -> Column:
    """True when two consecutive points of the ring are equal."""
    n = F.size(ring)
    return F.when(n < 2, F.lit(False)).otherwise(
        F.exists(F.sequence(F.lit(1), n - 1),
                 lambda i: (ring[i][0] == ring[i - 1][0]) & (ring[i][1] == ring[i - 1][1]))
    )


def contains_point(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd test of point (px, py) against one ring read as closed."""
    n = F.size(ring)

    def step(acc, i):
        a = ring[i]
        b = ring[(i + 1) % n]
        crosses = (a[1] > py) != (b[1] > py)
        x_at = a[0] + (py - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
        return acc + F.when(crosses & (px < x_at), F.lit(1)).otherwise(F.lit(0))

    count = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), step)
    return F.when(n < 3, F.lit(False)).otherwise((count % 2) == 1)


def nesting_depths(rings: Column | str) -> Column:
    """For each ring, how many other rings of the list contain its first point."""
    r = _col(rings)
    return F.transform(
        r,
        lambda ring, i: F.aggregate(
            F.sequence(F.lit(0), F.size(r) - 1),
            F.lit(0),
            lambda acc, j: acc + F.when(
                (j != i) & (F.size(ring) > 0) & contains_point(r[j], ring[0][0], ring[0][1]), F.lit(1)
            ).otherwise(F.lit(0)),
        ),
    )


def even_odd_area(rings: Column | str, ring_area: Callable[[Column], Column] = signed_area) -> Column:
    """Area of the points inside an odd number of rings (holes subtracted).

    For rings whose boundaries do not cross, that region's area is the sum of
    the ring areas with the sign ``(-1) ** depth``, where depth counts the other
    rings containing the ring.  Winding and start points do not change it.
    ``ring_area`` measures one ring.
    """
    r = _col(rings)
    depths = nesting_depths(r)
    return F.aggregate(
        F.sequence(F.lit(0), F.size(r) - 1),
        F.lit(0.0),
        lambda acc, i: acc + F.when(depths[i] % 2 == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.abs(ring_area(r[i])),
    )

"""Business reports. Each takes a :class:`~tillhouse.warehouse.star.Warehouse`.

Sums are exact decimals that skip nulls. Ratios are rounded once, half away from zero, and are
null for a zero divisor. Descending rankings sort null totals first.
"""

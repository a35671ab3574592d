"""SQL expressions for multi-precision integer arithmetic beyond Spark's 38-digit decimal limit."""

from collections.abc import Sequence
from typing import NamedTuple

LIMB_BASE = 10**9

_WIDE_INTEGER_TYPE = "decimal(38,0)"
_FACTOR_LIMBS_SQL = f"""cast(array(
    factor % {LIMB_BASE},
    factor % {LIMB_BASE**2}BD div {LIMB_BASE},
    factor % {LIMB_BASE**3}BD div {LIMB_BASE**2}BD,
    factor div {LIMB_BASE**3}BD) as array<decimal(11,0)>)"""


class Product(NamedTuple):
    """The product of three SQL integers of up to 38 digits, scaled by ``LIMB_BASE ** shift``."""

    first: str
    second: str
    third: str = "1"
    shift: int = 0


def sum_of_products(products: Sequence[Product]) -> str:
    """Build SQL for the exact sum, rounded to a double only at the end. The sign is always correct.

    Factors are split into nine-digit limbs and multiplied out. Partial products are accumulated
    from the lowest power up, keeping each limb within plus or minus half the base, so the most
    significant non-zero limb dominates all the others.
    """
    product_structs_sql = ", ".join(
        f"named_struct('shift', {shift}, 'factors', array({first}, {second}, {third}))"
        for first, second, third, shift in products
    )
    product_limbs_sql = f"""transform(
        cast(array({product_structs_sql}) as array<struct<shift: int, factors: array<{_WIDE_INTEGER_TYPE}>>>),
        product -> named_struct(
            'shift', product.shift,
            'limbs', transform(product.factors, factor -> {_FACTOR_LIMBS_SQL})))"""
    partial_products_sql = f"""flatten(transform({product_limbs_sql}, product ->
        transform(sequence(0, 63), at -> named_struct(
            'power', product.shift + int(at / 16) + int(at / 4) % 4 + at % 4,
            'value', product.limbs[0][int(at / 16)] * product.limbs[1][int(at / 4) % 4]
                * product.limbs[2][at % 4]))))"""
    limb_sql = f"(pmod(sum.open + {LIMB_BASE // 2}, {LIMB_BASE}) - {LIMB_BASE // 2})"
    return f"""aggregate(
        sort_array({partial_products_sql}),
        named_struct('power', 0, 'open', cast(0 as {_WIDE_INTEGER_TYPE}), 'closed', 0D),
        (sum, part) -> named_struct(
            'power', part.power,
            'open', part.value + if(
                part.power = sum.power, sum.open, cast((sum.open - {limb_sql}) / {LIMB_BASE} as {_WIDE_INTEGER_TYPE})),
            'closed', sum.closed + if(part.power = sum.power, 0, {limb_sql} * pow({LIMB_BASE}, sum.power))),
        sum -> sum.closed + sum.open * pow({LIMB_BASE}, sum.power))"""

from ledgerlens.bank import load_raw_export
from ledgerlens.plans.reporting.star import to_star_schema
from tests.builders import write_export
from tests.scaling.traffic import rows_moved


def test_date_dimension_does_not_repeat_duplicate_detection(mid_scale, tmp_path):
    ids = [*range(1, 2001), *range(1, 38)]
    export = write_export(
        tmp_path, transactions=[{"transaction_id": value} for value in ids]
    )
    with rows_moved(mid_scale) as stages:
        star_schema = to_star_schema(load_raw_export(mid_scale, export))
    assert [stage.written for stage in stages].count(37) == 1
    assert star_schema["dim_date"].count() == 1

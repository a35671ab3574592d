import pytest


@pytest.fixture(scope="session")
def apply(spark_at_scale, make_frame):
    """Apply a column function to a list of values and return the results in input order."""

    def run(func, values, dtype="string"):
        df = make_frame(
            spark_at_scale, list(enumerate(values)), f"place int, value {dtype}"
        )
        return [row[1] for row in sorted(df.select("place", func("value")).collect())]

    return run

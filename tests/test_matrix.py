"""What the feature matrix carries through its joins and sorts."""

import pytest

from pricebands.plans import matrix
from pricebands.sources.tables import labelled_history, requests


class Reached(Exception):
    pass


@pytest.mark.parametrize("step, most", [("number_series", 30), ("average_ranks", 5)])
def test_features_of_single_rows_are_not_carried_through_sorts_and_joins(spark, sf001, monkeypatch, step, most):
    def stop(df, *_):
        raise Reached(df.columns)

    monkeypatch.setattr(matrix.series, step, stop)
    with pytest.raises(Reached) as reached:
        matrix.feature_matrix(labelled_history(spark, sf001), requests(spark, sf001))
    columns = reached.value.args[0]
    assert len(columns) <= most and not {"temp_squared", "comfort_index", "dow_sin"} & set(columns)

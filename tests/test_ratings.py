"""Rating histograms: the worked example, strictness and the file job."""

import json
import os

import pytest

from clickmart.plans import ratings


def frame(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating int, ts bigint")


def test_worked_example(spark):
    df = frame(spark, [(1, 9, 5, 0), (2, 9, 5, 0), (3, 9, 1, 0), (4, 7, 3, 0), (5, None, 2, 0),
                       (6, 9, 0, 0), (7, 9, None, 0), (8, 9, 6, 0)])
    row = ratings.rating_histogram(df, 9).first()
    assert row.hist_film == [1, 0, 0, 0, 2]
    assert row.hist_all == [1, 1, 1, 0, 2]
    assert ratings.rating_histogram(df, 8).first().hist_film == [0, 0, 0, 0, 0]
    reasons = sorted(r.reason for r in ratings.validate_ratings(df).collect())
    assert reasons == ["null_item", "null_rating", "rating_out_of_range", "rating_out_of_range"]
    with pytest.raises(ratings.InvalidRatings):
        ratings.rating_histogram(df, 9, strict=True)


def test_per_item_form_agrees_with_single_item(spark, sf001):
    single = ratings.rating_histogram_from_tables(spark, sf001).first()
    per_item = {r.item_id: r for r in ratings.rating_histograms_by_item_from_tables(spark, sf001).collect()}
    assert per_item[9].hist == single.hist_film
    assert all(sum(r.hist) == r.ratings for r in per_item.values())
    assert all(f <= a for f, a in zip(single.hist_film, single.hist_all))


def test_file_job_writes_one_json_document(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    frame(spark, [(1, 9, 5, 0), (2, 9, 4, 0), (3, 1, 4, 0)]).write.option("sep", "\t").csv(src)
    ratings.rating_histogram_job(spark, src, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    doc = json.loads(open(os.path.join(out, parts[0])).read())
    assert doc == {"hist_film": [0, 0, 0, 1, 1], "hist_all": [0, 0, 0, 2, 1]}

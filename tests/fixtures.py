"""A tiny hand-checked source set with NULLs, repeats and case variants.

The rows are made up for the tests; the expected values were worked out by hand.
"""

import datetime as dt

from sellerkpi.schemas import SOURCES
from sellerkpi.sources.tables import SourceSet, conform

D = dt.date


def golden_frames(spark) -> dict:
    """The made-up tables; columns that no metric reads are NULL."""
    frames = {
        "auth_tokens": spark.createDataFrame(
            [(1, 1, "a", "EU", True), (2, 1, "b", "EU", True), (3, 1, "c", "NA", True),
             (4, 2, None, "NA", True), (5, None, "d", "FE", True), (6, 3, "e", "XX", True),
             (7, 2, "f", "EU", False), (8, 4, "g", None, False), (9, 5, "h", "NA", None)],
            "token_id bigint, client_id bigint, auth_token string, region string, status boolean"),
        "plan_subscriptions": spark.createDataFrame(
            [(1, "Gold"), (1, "Silver"), (2, "Gold"), (3, "freemium"), (4, "Plan_Free"),
             (5, None), (6, "Gold"), (7, "Gold"), (8, "Gold"), (None, "Gold")],
            "client_id bigint, plan_id string"),
        "accounts": spark.createDataFrame(
            [(1, True), (2, False), (3, True), (4, True), (5, True), (6, True), (7, True),
             (8, True)], "client_id bigint, profits_started boolean"),
        "monthly_sales": spark.createDataFrame(
            [(1, D(2024, 2, 1), 10.0), (1, D(2024, 2, 1), 5.0), (2, D(2024, 2, 1), 7.0),
             (3, D(2024, 2, 1), 1.0), (4, D(2024, 2, 1), 9.0), (5, D(2024, 2, 1), 9.0),
             (6, D(2024, 2, 1), 0.0), (6, D(2024, 1, 1), 50.0), (7, D(2024, 2, 1), 3.0),
             (8, D(2024, 2, 1), 2.0), (None, D(2024, 2, 1), 4.0)],
            "client_id bigint, purchase_month date, gross_sales double"),
        "notification_settings": spark.createDataFrame(
            [(1, 1, 0, 0), (2, 1, 1, 1), (3, 0, None, 0), (7, 0, 0, 0)],
            "client_id bigint, daily int, weekly int, monthly int"),
        "listings": spark.createDataFrame(
            [(1, "A", 5.0, 1.0, True), (1, "B", 5.0, None, True), (3, "A", 0.0, 0.0, True),
             (7, "C", 2.0, 0.0, True), (6, "D", 0.0, 3.0, True), (2, "E", 9.0, 9.0, False),
             (8, "F", 4.0, 1.0, True), (None, "G", 1.0, 1.0, True)],
            "token_id bigint, asin string, product_cost double, shipping_cost double, "
            "is_active boolean"),
        "tracked_products": spark.createDataFrame(
            [(10, 1), (11, 1), (12, 2), (13, None), (14, 4)], "product_id bigint, client_id bigint"),
        "tracked_keywords": spark.createDataFrame(
            [(10, 100), (10, 101), (11, 100), (11, None), (13, 102), (14, 100), (14, 103),
             (99, 104)], "product_id bigint, phrase_id bigint"),
    }
    return {name: conform(frame, SOURCES[name], fill_missing=True) for name, frame in frames.items()}


def golden_sources(spark) -> SourceSet:
    return SourceSet.from_frames(spark, golden_frames(spark))

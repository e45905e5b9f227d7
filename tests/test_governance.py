"""Masks and tag-based column visibility."""

from __future__ import annotations

import pytest

from emporium.functions.masking import mask_email
from emporium.operators.governance import EMAIL_POLICIES, EMAIL_ROLES, apply_masks, project_by_tags


def test_partial_mask(spark):
    df = spark.createDataFrame([("alice@x.com",), ("invalid_email",), (None,), ("é@y.org",), (" bob@z",)], "email string")
    got = [r[0] for r in df.select(mask_email("email")).collect()]
    assert got == ["al*****@x.com", "*****", None, "é@*****@y.org", " b*****@z"]
    assert [r[0] for r in df.select(mask_email("email", is_admin=True)).collect()][0] == "alice@x.com"


def test_role_masks_by_priority(spark):
    df = spark.createDataFrame([("c1", "alice@x.com"), ("c2", None)], "customer_id string, email string")
    shown = {role: [r.email for r in apply_masks(df, EMAIL_POLICIES, role, EMAIL_ROLES).collect()] for role in EMAIL_ROLES}
    assert shown["admins"] == ["alice@x.com", None]
    assert shown["restricted_analyst"] == ["***MASKED***", "***MASKED***"]
    assert shown["data_analyst"] == ["al*****@x.com", None]
    with pytest.raises(ValueError):
        apply_masks(df, EMAIL_POLICIES, "intern", EMAIL_ROLES)


def test_tag_projection(spark):
    df = spark.createDataFrame([], "customer_id string, name string, email string, phone string, city string, dt date")
    assert project_by_tags(df, "data_analyst").columns == ["customer_id", "name", "city", "dt"]
    assert project_by_tags(df, "data_engineer").columns == df.columns

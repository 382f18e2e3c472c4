"""Rules that flag sensitive key/value pairs; findings report the rule, never the value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key names that mark a value as sensitive (any case).
SENSITIVE_KEY = r"(?i)(token|auth|access|secret|key|password|credential|session)"
# A whole JSON Web Token: 'eyJ' header, payload and signature joined by dots (any case).
JWT = r"(?i)^eyJ[a-z0-9]+\.[a-z0-9]+\.[a-z0-9_-]+\z"
# A UUID anywhere in the value (any case).
UUID = r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
# Exactly 64 decimal digits.
DIGITS64 = r"^[0-9]{64}\z"


def sensitive_rule(key: Column, value: Column) -> Column:
    """The first rule that holds -- 'key', 'jwt', 'uuid', 'digits64' -- or NULL.

    Pairs with an empty or missing key, or a missing value, are never flagged.
    """
    checked = key.isNotNull() & (key != "") & value.isNotNull()
    return (F.when(~checked, F.lit(None).cast("string"))
            .when(key.rlike(SENSITIVE_KEY), F.lit("key"))
            .when(value.rlike(JWT), F.lit("jwt"))
            .when(value.rlike(UUID), F.lit("uuid"))
            .when(value.rlike(DIGITS64), F.lit("digits64")))

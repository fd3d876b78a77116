"""Market settings shared by the jobs. Each value can be overridden through the Spark config."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

PRIMARY_SHOP = "Arcadune"
PRIMARY_SHOP_ID = "61"
CURRENCY = "USD"
BLOCKED_TAGS = ("restricted",)
AS_OF = date(2026, 4, 1)


@dataclass(frozen=True)
class Settings:
    """The shop to forecast sales for, the currency to model, the tags to exclude and the as-of date.

    Jobs never read the system clock, so reruns over the same tables are reproducible.
    """

    primary_shop: str = PRIMARY_SHOP
    primary_shop_id: str = PRIMARY_SHOP_ID
    currency: str = CURRENCY
    blocked_tags: tuple[str, ...] = BLOCKED_TAGS
    as_of: date = AS_OF

    @classmethod
    def of(cls, spark: SparkSession) -> "Settings":
        """Read the session's ``spark.saletide.*`` settings."""
        tags = spark.conf.get("spark.saletide.blockedTags", ",".join(BLOCKED_TAGS))
        return cls(
            primary_shop=spark.conf.get("spark.saletide.primaryShop", PRIMARY_SHOP),
            primary_shop_id=spark.conf.get(
                "spark.saletide.primaryShopId", PRIMARY_SHOP_ID
            ),
            currency=spark.conf.get("spark.saletide.currency", CURRENCY),
            blocked_tags=tuple(tag for tag in tags.split(",") if tag),
            as_of=date.fromisoformat(
                spark.conf.get("spark.saletide.asOf", AS_OF.isoformat())
            ),
        )

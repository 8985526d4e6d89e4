"""Storage-independent access to a registry snapshot."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.cleaning import drop_blank_keys, normalize_ids
from firmlake.operators.merges import KeySet, union_all
from firmlake.operators.picks import first_per_key
from firmlake.operators.ranking import HotGroups

COMPANY = "enterprise_number"
ENTITY = "entity_number"
ESTABLISHMENT = "establishment_number"

# Child tables keyed by enterprise number and by entity number, respectively.
COMPANY_TABLES = ("establishments", "branches")
ENTITY_TABLES = ("denominations", "addresses", "activities", "contacts")
REGISTRY_TABLES = ("enterprises", *COMPANY_TABLES, *ENTITY_TABLES, "code_labels")

# Extracts identify a label's language by either an abbreviation or a numeric code.
FRENCH_LABELS = ("FR", "1")
DUTCH_LABELS = ("NL", "2")


def key_by_company(df: DataFrame) -> DataFrame:
    """Rename the entity number column to the company join key."""
    return df.withColumnRenamed(ENTITY, COMPANY)


def key_by_establishment(df: DataFrame) -> DataFrame:
    """Rename the entity number column to the establishment join key."""
    return df.withColumnRenamed(ENTITY, ESTABLISHMENT)


def _table(name: str) -> property:
    return property(
        lambda registry: registry.table(name),
        doc=f"All ``{name}`` rows, with clean numbers.",
    )


class Registry:
    """The eight registry tables with normalized IDs, loaded lazily through ``load``.

    Names, addresses, activities and contacts are keyed by an *entity* number, which may refer to a
    company or an establishment, or be orphaned. Every table has a unique ``line_no`` in file order.
    """

    enterprises = _table("enterprises")
    establishments = _table("establishments")
    branches = _table("branches")
    denominations = _table("denominations")
    addresses = _table("addresses")
    activities = _table("activities")
    contacts = _table("contacts")

    def __init__(
        self,
        load: Callable[[str], DataFrame],
        label_language: Sequence[str] = FRENCH_LABELS,
    ):
        self.table = cache(lambda name: normalize_ids(load(name)))
        self.label_language = label_language

    @cached_property
    def companies(self) -> DataFrame:
        """The ``enterprises`` table deduplicated by enterprise number, keeping the first row."""
        return first_per_key(
            drop_blank_keys(self.enterprises, COMPANY), [COMPANY], "line_no"
        ).drop("line_no")

    @cached_property
    def labels(self) -> DataFrame:
        """The ``code_labels`` rows in the configured language."""
        return self.table("code_labels").filter(
            F.col("lang").isin(*self.label_language)
        )

    @cached_property
    def of_companies(self) -> "Registry":
        """The registry without establishment-level or orphaned rows, which per-company lists do not need."""
        return self.only(self.enterprises)

    @cached_property
    def hot_numbers(self) -> HotGroups:
        """Hot keys with too many names, addresses, activities, contacts and establishments for a single task."""
        return self._hot_in(*ENTITY_TABLES, "establishments")

    @cached_property
    def hot_entities(self) -> HotGroups:
        """Like :attr:`hot_numbers`, but without counting establishments."""
        return self._hot_in(*ENTITY_TABLES)

    def only(self, companies: DataFrame) -> "Registry":
        """Return the registry filtered to rows keyed by the enterprise numbers in ``companies``."""
        company_keys = KeySet(companies, COMPANY)

        def load_filtered(name: str) -> DataFrame:
            df = self.table(name)
            key = next(
                (column for column in (COMPANY, ENTITY) if column in df.columns), None
            )
            return company_keys.filter(df, key) if key else df

        return Registry(load_filtered, self.label_language)

    def _hot_in(self, *tables: str) -> HotGroups:
        child_keys = [
            key_by_company(self.table(name)).select(COMPANY) for name in tables
        ]
        return HotGroups(union_all(child_keys).dropna(), [COMPANY])

"""Load the branch dimension and select which branches to ingest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.ids import entity_id
from tillhouse.functions.payloads import (
    FLAG_TYPE,
    parse_flag,
    struct_schema,
    with_parsed_body,
)
from tillhouse.functions.sql import named
from tillhouse.functions.text import null_if_empty, leading_number
from tillhouse.ingest.polls import ORDER_SYSTEM, Feed, Loader
from tillhouse.operators.merge import record_version_expr
from tillhouse.sources.tables import BRANCHES

BRANCH_NUMBER = f"try_cast(coalesce({leading_number('organization_name')}, {leading_number('organization_code')}) AS bigint)"


@dataclass(frozen=True)
class BranchSelection:
    """Selects either all branches or those whose number is within an inclusive range.

    The branch number is the numeric prefix of the name, falling back to that of the code.
    """

    number_from: int = 10
    number_to: int = 24
    select_all: bool = False

    def mark(self, branches: DataFrame) -> DataFrame:
        """Add ``branch_number`` and ``is_selected``."""
        low, high = sorted((self.number_from, self.number_to))
        is_selected = (
            "true"
            if self.select_all
            else f"coalesce(branch_number BETWEEN {low} AND {high}, false)"
        )
        return branches.select(
            "*", *named(branch_number=BRANCH_NUMBER, is_selected=is_selected)
        )


ALL_BRANCHES = BranchSelection(select_all=True)


def branch_records(polls: DataFrame) -> DataFrame:
    """Build one branch record per payload, skipping payloads without an id."""
    valid_polls = with_parsed_body(
        polls, struct_schema("id", "name", "code", disabled=FLAG_TYPE)
    ).filter("body.id <> ''")
    return valid_polls.select(
        *named(
            organization_id=entity_id("body.id", "org"),
            organization_name=f"coalesce({null_if_empty('body.name')}, organization_id)",
            organization_code=f"coalesce({null_if_empty('body.code')}, {leading_number('body.name')}, '')",
            is_active=f"NOT {parse_flag('body.disabled')}",
            updated_at="fetched_at",
            age=record_version_expr(),
        )
    )


BRANCH_FEED = Feed(ORDER_SYSTEM, ("organizations",), branch_records)

load_branches = Loader(BRANCHES, lambda records: records)

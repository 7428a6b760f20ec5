"""Model definitions: cleaned, flattened tables built on the raw objects and departments.

Models are written in SQL because persistent views can only be defined in SQL. A name in braces
is a placeholder for a source table or an upstream model.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from vitrine.functions import json_sql
from vitrine.functions.keys import surrogate_key_sql
from vitrine.plans.modelling import nested
from vitrine.sources.schemas import OBJECT_KEYS

_INPUT_REF_PATTERN = re.compile(r"\{(\w+)\}")


@dataclass(frozen=True)
class Model:
    """A named query. If set, ``key`` is tested to be unique and non-null."""

    name: str
    query: str
    key: str | None = None
    as_table: bool = False

    @property
    def inputs(self) -> list[str]:
        """The tables and models that the query reads."""
        return _INPUT_REF_PATTERN.findall(self.query)

    def sql(self, catalog_names: Mapping[str, str]) -> str:
        """Render the query, replacing each input placeholder with its catalog name."""
        return _INPUT_REF_PATTERN.sub(lambda match: catalog_names[match[1]], self.query)


def _snake_case_column(key: str) -> str:
    """Return a select expression that aliases a JSON key's column to its snake_case name."""
    if key == "tags":
        return f"{json_sql.canonicalize('tags')} AS tags"
    # The misspelt name is kept because reports depend on it.
    alias = (
        "addiational_image"
        if key == "additionalImages"
        else re.sub("(?<=[a-z])(?=[A-Z])", "_", key).lower()
    )
    return f"{key.lower()} AS {alias}"


_OBJECT_COLUMNS = ", ".join(
    _snake_case_column(key)
    for key in OBJECT_KEYS
    if key not in ("constituents", "measurements")
)

DEPARTMENTS_BASE = Model(
    "departments_base",
    "SELECT departmentid AS department_id, departmentname AS department_name FROM {departments}",
    key="department_id",
)

OBJECTS_BASE = Model(
    "objects_base",
    f"SELECT DISTINCT {_OBJECT_COLUMNS} FROM {{objects}}",
    key="object_id",
)

OBJECT_MEASUREMENTS = Model(
    "object_measurements",
    f"""
    SELECT
        {surrogate_key_sql("objectid", "element.elementName", "element.elementDescription")} AS unique_id,
        objectid AS object_id,
        element.elementName AS measurement_element_name,
        element.elementDescription AS measurement_element_description,
        {", ".join(nested.size_aggregates("element"))}
    FROM (SELECT objectid, explode({nested.MEASURED_ELEMENTS}) AS element FROM {{objects}})
    WHERE {nested.has_measurements("element")}
    GROUP BY objectid, element.elementName, element.elementDescription
    """,
    key="unique_id",
)

# The surrogate key excludes the role, so a person with two roles on the same object fails the uniqueness test.
CONSTITUENTS = Model(
    "constituents",
    f"""
    SELECT {surrogate_key_sql("object_id", "constituent_id")} AS unique_id, *
    FROM (
        SELECT DISTINCT
            objectid AS object_id,
            person.constituentID AS constituent_id,
            person.role AS constituent_role,
            person.name AS constituent_name,
            person.constituentULAN_URL AS constituent_ulan_url,
            person.constituentWikidata_URL AS constituent_wikidata_url,
            person.gender AS constituent_gender
        FROM (SELECT objectid, explode({nested.CONSTITUENTS}) AS person FROM {{objects}})
    )
    """,
    key="unique_id",
)

# Smoke-test models that need no source data. They verify that a new target can store and resolve models.
STARTER_TABLE = Model(
    "starter_table", "SELECT explode(array(1, NULL)) AS id", as_table=True
)
STARTER_VIEW = Model("starter_view", "SELECT id FROM {starter_table} WHERE id = 1")

MODELS = (
    DEPARTMENTS_BASE,
    OBJECTS_BASE,
    OBJECT_MEASUREMENTS,
    CONSTITUENTS,
    STARTER_TABLE,
    STARTER_VIEW,
)

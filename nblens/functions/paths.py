"""Object names of notebooks and repository metadata files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOTEBOOK_NAME = "(?:^|/)nb_([0-9]+)\\.ipynb$"
REPO_NAME = "(?:^|/)repo_([0-9]+)\\.json$"
GITHUB_PREFIX = "https://github.com/"


def notebook_id(path: Column) -> Column:
    """The integer in ``nb_<id>.ipynb`` (base name of the path), NULL when the name does not fit."""
    digits = F.regexp_extract(path, NOTEBOOK_NAME, 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def repo_id(path: Column) -> Column:
    """The integer in ``repo_<id>.json``, NULL when the name does not fit."""
    digits = F.regexp_extract(path, REPO_NAME, 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def notebook_path(nb_id: Column) -> Column:
    """Object name ``nb_<id>.ipynb``."""
    return F.concat(F.lit("nb_"), nb_id.cast("string"), F.lit(".ipynb"))


def repo_path(repo_id_col: Column) -> Column:
    """Object name ``repo_<id>.json``."""
    return F.concat(F.lit("repo_"), repo_id_col.cast("string"), F.lit(".json"))


def owner_link(owner_login: Column) -> Column:
    """Profile address of an owner."""
    return F.concat(F.lit(GITHUB_PREFIX), owner_login)

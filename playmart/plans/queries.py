"""End-to-end jobs that run on a feed archive.

Each function writes its tables to new scratch directories and returns a summary of the output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import date_key, timestamp_literal
from playmart.operators.merge import union_all
from playmart.plans import erasure, publish
from playmart.plans.inbox import load_inbox
from playmart.schemas import feeds, normalized
from playmart.schemas import warehouse as schema
from playmart.schemas.spec import TableSpec
from playmart.session import run_concurrently
from playmart.sources.archive import Archive
from playmart.sources.scratch import materialize, new_scratch_path
from playmart.sources.tables import TableFolder
from playmart.warehouse.replay import iter_source_snapshots

"""Applying the forms for branches, staff, categories and payment methods, one request after another.

Whether a name is free depends on every request before, so a table's requests are applied in one loop per table.
These tables and their requests don't grow with the business. Customers, which do, are in :mod:`tillspark.operators.edits`.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Form(NamedTuple):
    """A table's columns that its form fills, those that an update replaces, and its name in the audit trail."""

    columns: dict[str, str]   # column of the table -> label
    updates: tuple[str, ...]
    unique: bool              # whether an update must give a free name
    audited_as: str


_BRANCH = {"name": "Name", "address": "Address", "contact": "Contact", "tax_rate": "Tax rate", "vat_id": "VAT ID", "logo_url": "Logo"}
FORMS = {
    "branches": Form(_BRANCH, tuple(_BRANCH), True, "branches"),
    "staff": Form({"username": "Username", "role": "Role", "branch_id": "Branch"}, ("branch_id",), False, "users"),
    "categories": Form({"name": "Name"}, (), True, "categories"),
    "payment_methods": Form({"name": "Name"}, ("name",), True, "payment_methods"),
}
_APPLIED = "reason string, changed array<string>, new_id long, form array<string>, details string"


def _text(value: str | None) -> str:
    return "null" if value is None else f'"{value}"'


def _applier(form: Form) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def apply(stored: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
        return _apply(form, stored, requests)
    return apply


def _apply(form: Form, stored: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
    """Apply ``requests`` (``sent`` holds the form's values) to ``stored`` (``id``, ``sent``) in order of ``seq``."""
    columns = list(form.columns)
    rows = {int(i): list(values) for i, values in zip(stored["id"], stored["sent"])}
    given, last_id, deleted, out = set(rows), max(rows, default=0), set(), []
    holders: dict[str | None, set[int]] = {}
    for i, values in rows.items():
        holders.setdefault(values[0], set()).add(i)
    for request in requests.sort_values("seq").itertuples():
        action, values = request.action, list(request.sent)
        target = None if pd.isna(request.row_id) else int(request.row_id)
        needs_name = action == "create" or action == "update" and form.unique
        reason = None
        if action not in ("create", "update", "delete") or action == "update" and not form.updates:
            reason = "unknown_action"
        elif action != "create" and target not in given:
            reason = "unknown_row"
        elif action != "create" and target in deleted:
            reason = "deleted_row"
        elif needs_name and not values[0]:
            reason = "missing_name"
        elif needs_name and holders.get(values[0], set()) - {target if action == "update" else None}:
            reason = "name_taken"
        changed = details = after = None
        if reason is None:
            before = rows.get(target)
            if action == "create":
                target, after = last_id + int(request.seq), values
            elif action == "update":
                after = [v if c in form.updates else b for c, v, b in zip(columns, values, before)]
                edits = [(c, b, a) for c, b, a in zip(columns, before, after) if (b or "") != (a or "")]
                changed = [c for c, _, _ in edits]
                details = ", ".join(f"{form.columns[c]}: {_text(b)} -> {_text(a)}" for c, b, a in edits) or "No changes"
            details = details or f"{form.columns[columns[0]]}: {_text((after or before)[0])}"
            if before is not None:
                holders[before[0]].discard(target)
            if after is None:
                deleted.add(target)
                del rows[target]
            else:
                rows[target] = after
                holders.setdefault(after[0], set()).add(target)
        out.append((request.seq, reason, changed, target if reason is None else None, after, details))
    frame = pd.DataFrame(out, columns=["seq", "reason", "changed", "new_id", "form", "details"])
    return frame.astype({"new_id": "Int64"})


def apply_requests(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """All requests but those for customers, with a ``reason`` if rejected, else what they ``changed`` and the row they left.

    ``form`` holds that row's values of the form's columns as text, NULL after a deletion, and ``new_id`` its id.
    Names are compared exactly; deletions and renames free them. A created row gets the table's highest id plus ``seq``.
    """
    requests = requests.where(~F.col("table_name").eqNullSafe("shoppers"))
    role = F.when(F.coalesce("role", F.lit("")) == "", F.lit("cashier")).otherwise(F.col("role"))
    sent = {"username": F.col("name"), "role": role, "branch_id": F.nullif("branch_id", F.lit(0))}
    other = requests.where(~F.coalesce(F.col("table_name").isin(*FORMS), F.lit(False)))
    applied = other.select("seq", F.lit("unknown_table").alias("reason"))
    for name, form in FORMS.items():
        values = dict(sent, name=F.lower("name")) if name == "payment_methods" else sent
        asked = requests.where(F.col("table_name") == name).select(
            F.lit(0).alias("k"), "seq", "action", "row_id", F.array(*[values.get(c, F.col(c)).cast("string") for c in form.columns]).alias("sent"))
        stored = tables[name].select(F.lit(0).alias("k"), "id", F.array(*[F.col(c).cast("string") for c in form.columns]).alias("sent"))
        applied = applied.unionByName(stored.groupBy("k").cogroup(asked.groupBy("k")).applyInPandas(
            _applier(form), f"seq long, {_APPLIED}"), allowMissingColumns=True)
    return requests.join(applied, "seq")


def edited_table(name: str, table: DataFrame, applied: DataFrame) -> DataFrame:
    """``table`` as the accepted requests leave it. New payment methods are active; new staff date from their request."""
    last = (applied.where(F.col("reason").isNull() & (F.col("table_name") == name)).groupBy(F.col("new_id").alias("id"))
            .agg(F.max_by(F.struct("form", "received_at"), "seq").alias("_last")))
    both = table.withColumn("_stored", F.lit(True)).join(last, "id", "full").where("_last IS NULL OR _last.form IS NOT NULL")
    form = {c: F.when(F.col("_last").isNull(), F.col(c)).otherwise(F.col("_last.form")[i].cast(table.schema[c].dataType))
            for i, c in enumerate(FORMS[name].columns)}
    new = {"is_active": F.lit(True), "created_at": F.col("_last.received_at")}
    form |= {c: F.when(F.col("_stored"), F.col(c)).otherwise(v) for c, v in new.items() if c in table.columns}
    return both.select("id", *[form[c].alias(c) for c in table.columns if c != "id"])


def audit(applied: DataFrame) -> DataFrame:
    """One CREATE, UPDATE or DELETE change per accepted request."""
    names = F.create_map(*[F.lit(x) for name, form in FORMS.items() for x in (name, form.audited_as)])
    return applied.where(F.col("reason").isNull()).select(
        "seq", names[F.col("table_name")].alias("table_name"), F.col("new_id").alias("row_id"), F.upper("action").alias("action"),
        "details", "username", F.col("received_at").alias("timestamp"))

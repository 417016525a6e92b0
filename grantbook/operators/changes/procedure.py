"""How a change procedure is declared: its arguments, its judgement and its effects.

Effects map table columns to SQL expressions over an accepted request.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from grantbook.functions.text import format_template, quoted
from grantbook.operators.integrity.rules import ACCEPTED
from grantbook.schema import TABLES
from grantbook.sources.catalog import AUDIT_LOG

if TYPE_CHECKING:
    from grantbook.operators.changes.timeline import Timeline


class Effect:
    """What accepted requests do to one table, if they also satisfy ``when``.

    ``columns`` take the request's value of the same name, and ``values`` any SQL expression.
    """

    def __init__(self, table: str, *columns: str, when: str = "true", **values: str):
        self.table = table
        self.values: Mapping[str, str] = {name: name for name in columns} | values
        self.applies = f"{ACCEPTED} AND ({when})"

    def rows(
        self, verdicts: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """``request_id``, ``request_ts`` and the table's ``columns`` for each request concerned."""
        columns = self.values if columns is None else columns
        values = (f"{self.value(name)} AS {name}" for name in columns)
        return verdicts.where(self.applies).selectExpr(
            "request_id", "request_ts", *values
        )

    @property
    def digest(self) -> str:
        """SQL for a hash of all that a request does and other requests can see."""
        fields = (TABLES[self.table].field(column) for column in self.values)
        seen = (self.values[field.name] for field in fields if not field.is_bulky)
        return f"xxhash64(request_id, {', '.join(f'{v}, ({v}) IS NULL' for v in seen)})"

    def value(self, column: str) -> str:
        """SQL for what a request puts in ``column``."""
        default = TABLES[self.table].field(column).default
        return self.values.get(column, "NULL" if default is None else str(default))


class Insert(Effect):
    """Add a row. The id that the request has reserved for it is in request column ``new_id``."""

    def __init__(
        self, table: str, *columns: str, new_id: str = "new_id", **values: str
    ):
        super().__init__(table, *columns, **{TABLES[table].key: new_id}, **values)
        self.new_id = new_id


class Update(Effect):
    """Set columns of the row whose primary key is among the values."""


class Delete(Effect):
    """Remove the rows that hold all the values."""

    @property
    def by_key(self) -> bool:
        """An id names one row for ever, while other values may match again after the delete."""
        return TABLES[self.table].key in self.values


class Audit(Insert):
    """Add an audit log entry. ``details`` may hold request columns in braces."""

    def __init__(
        self,
        action: str,
        entity: str,
        entity_id: str,
        details: str,
        *,
        by: str = "CAST(NULL AS bigint)",
        when: str = "true",
    ):
        super().__init__(
            AUDIT_LOG,
            new_id=f"{action}_{entity}_log_id",
            when=when,
            action_type=quoted(action),
            entity_type=quoted(entity),
            entity_id=entity_id,
            performed_by=by,
            details=format_template(details),
        )


Validator = Callable[["Timeline", DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class Procedure:
    """One operation of the journal.

    ``judge`` takes the state and the requests, and adds ``error_code`` and ``error_message``. It
    sees the ``arguments`` only. ``payload`` names bulky columns that are just stored; they stay out
    of the judge's shuffles and are joined to the accepted requests afterwards. ``subject`` is the
    id that an accepted request's outcome reports. A procedure ``runs_alone`` if it changes
    something that other judges read only as stored.

    Its requests bear on each other's verdicts only if they agree in the expressions ``rivalry``,
    and such rivals are always judged together. Without any, that is all of them.
    """

    operation: str
    judge: Validator
    arguments: Sequence[str]
    effects: Sequence[Effect]
    subject: str
    payload: Sequence[str] = ()
    runs_alone: bool = False
    rivalry: Sequence[str] = ()

    @property
    def argument_names(self) -> list[str]:
        """An argument is a journal column, or a SQL expression with an alias."""
        return [argument.rpartition(" AS ")[2] for argument in self.arguments]

    @property
    def inserts(self) -> list[Insert]:
        return [effect for effect in self.effects if isinstance(effect, Insert)]


def procedure(
    *,
    arguments: Sequence[str],
    effects: Sequence[Effect],
    subject: str = "new_id",
    payload: Sequence[str] = (),
    runs_alone: bool = False,
    rivalry: Sequence[str] = (),
) -> Callable[[Validator], Procedure]:
    """Declare the decorated judge as the procedure for the operation of the same name."""

    def declare(judge: Validator) -> Procedure:
        declared = (arguments, effects, subject, payload, runs_alone, rivalry)
        return Procedure(judge.__name__, judge, *declared)

    return declare

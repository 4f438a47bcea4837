"""A versioned symbol table, updated incrementally from incoming deliveries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradeloom.operators.deliveries import (
    select_valid_rows,
    deduplicate_symbols,
    parse_delivery,
    apply_symbol_revision,
    invalid_symbol_lines,
)
from tradeloom.operators.reference import INSTRUMENT, tradable_symbols
from tradeloom.operators.relational import first_per_key, last_per_key
from tradeloom.operators.symbols import (
    attach_quotes,
    clean_symbol_lines,
    quote_candidates,
    unquoted_symbols,
)
from tradeloom.schemas import SYMBOL_FIELDS, TABLE_SCHEMAS
from tradeloom.sources.versions import VersionedTable
from tradeloom.workspace import cached

REVISION_SCHEMA = f"{TABLE_SCHEMAS['symbols']}, added_in int, changed_in int"


@dataclass(frozen=True)
class SymbolTable:
    """Each update reads the latest complete revision and writes the next, so no update is lost."""

    spark: SparkSession
    folder: str

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/symbols", REVISION_SCHEMA)

    def newest_path(self) -> str:
        """Return the latest revision's path, which plans can read as the ``symbols`` table."""
        return self._table.folder(self._table.revisions()[-1])

    def read(self) -> DataFrame:
        """Read the current symbols, with the revisions that added and last changed each."""
        return self._table.read_latest()

    def start_from(self, symbols: DataFrame) -> None:
        """Write the deduplicated symbols as revision 0, unless the table already exists."""
        if not self._table.revisions():
            audit_columns = {"added_in": lit(0), "changed_in": lit(0)}
            self._table.write(
                deduplicate_symbols(symbols).withColumns(audit_columns), 0
            )

    def merge_csv(self, lines: DataFrame) -> None:
        """Upsert symbols from CSV lines and quarantine invalid lines."""
        with cached(parse_delivery(lines, ["symbols"])) as parsed_df:
            quarantine = VersionedTable(self.spark, f"{self.folder}/quarantine")
            quarantine.write(invalid_symbol_lines(parsed_df), self._next_revision())
            valid_df = select_valid_rows(parsed_df, "symbols", SYMBOL_FIELDS)
            self._revise(last_per_key(valid_df, INSTRUMENT, "line_id"))

    def add_candidates(self, lines: DataFrame, quotes: DataFrame) -> None:
        """Insert new currency symbols from a comma-separated list if they have a quote."""
        self._revise(
            self._new_and_quoted(quote_candidates(lines, ["currency"]), quotes)
        )

    def add_raw_list(self, lines: DataFrame, quotes: DataFrame) -> None:
        """Insert new tradable currencies and equities from a tab-separated list."""
        candidates = quote_candidates(clean_symbol_lines(lines), ["currency", "equity"])
        self._revise(tradable_symbols(self._new_and_quoted(candidates, quotes)))

    def _new_and_quoted(self, candidates: DataFrame, quotes: DataFrame) -> DataFrame:
        new_symbols = unquoted_symbols(candidates, self.read())
        return attach_quotes(first_per_key(new_symbols, INSTRUMENT, "line_id"), quotes)

    def _next_revision(self) -> int:
        return max(self._table.revisions(), default=-1) + 1

    def _revise(self, updates: DataFrame) -> None:
        revision = self._next_revision()
        self._table.write(
            apply_symbol_revision(self.read(), updates, revision), revision
        )

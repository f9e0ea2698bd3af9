"""Queries that read raw dumps and registry documents into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import tables
from ledgerlens.operators import contracts as contract_ops
from ledgerlens.session import scratch_dir
from ledgerlens.sources import dumps, ledger, registry, results


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions parsed from the raw dump lines."""
    return dumps.read_transactions(tables.dump_lines(spark, data_dir))


def read_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed blocks parsed from the raw dump lines."""
    return dumps.read_blocks(tables.dump_lines(spark, data_dir))


def read_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed contracts parsed from the raw dump lines."""
    return dumps.read_contracts(tables.dump_lines(spark, data_dir))


def read_scams_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry CSV lines as id, status and addresses."""
    return dumps.read_scams_csv(tables.dump_lines(spark, data_dir))


def route_mixed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dump line labelled by its shape."""
    return dumps.route_mixed_records(tables.dump_lines(spark, data_dir))


def read_scams_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed registry entries from the raw JSON documents."""
    return registry.read_scams_json(tables.registry_docs(spark, data_dir))


def scam_registry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ragged CSV line per registry entry."""
    return registry.scam_registry_csv(tables.registry_docs(spark, data_dir))


def contract_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean CSV lines from the contract features job's text output."""
    features = contract_ops.contract_features(tables.transactions(spark, data_dir),
                                              tables.contracts(spark, data_dir))
    return results.contract_features_csv(results.render(features, "features"))


def load_ledger_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dump lines into the tables of a new ledger; what became of each file."""
    return ledger.load(tables.dump_lines(spark, data_dir), scratch_dir(spark, "ledger"))


_INT = "[+-]?[0-9]+"


def _strict(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_INT}') THEN TRY_CAST({expr} AS {sql_type}) END"


def _epoch(expr: str) -> str:
    return f"to_timestamp({_strict(expr, 'BIGINT')})"


def _f(i: int) -> str:
    return f"f[{i + 1}]"


_SPLIT = "SELECT file, line_no, line, string_split(line, ',') AS f FROM dump_lines"

READ_TRANSACTIONS_SQL = f"""
SELECT file, line_no, {_strict(_f(0), 'BIGINT')} AS block_number, {_f(1)} AS from_address,
       CASE WHEN {_f(2)} IN ('null', '') THEN NULL ELSE {_f(2)} END AS to_address,
       {_strict(_f(3), 'DECIMAL(38,0)')} AS value, {_strict(_f(4), 'BIGINT')} AS gas,
       {_strict(_f(5), 'BIGINT')} AS gas_price, {_epoch(_f(6))} AS block_timestamp
FROM ({_SPLIT}) WHERE starts_with(file, 'transactions/') AND len(f) = 7 AND {_f(0)} <> 'block_number'
"""

READ_BLOCKS_SQL = f"""
SELECT file, line_no, {_strict(_f(0), 'BIGINT')} AS number, {_f(1)} AS hash, {_f(2)} AS miner,
       {_strict(_f(3), 'DECIMAL(38,0)')} AS difficulty, {_strict(_f(4), 'BIGINT')} AS size,
       {_strict(_f(5), 'BIGINT')} AS gas_limit, {_strict(_f(6), 'BIGINT')} AS gas_used,
       {_epoch(_f(7))} AS timestamp, {_strict(_f(8), 'BIGINT')} AS transaction_count
FROM ({_SPLIT})
WHERE starts_with(file, 'blocks/') AND len(f) = 9 AND regexp_full_match({_f(4)}, '[+-]?[0-9]+')
"""

READ_CONTRACTS_SQL = f"""
SELECT file, line_no, {_f(0)} AS address,
       CASE lower({_f(1)}) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_erc20,
       CASE lower({_f(2)}) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_erc721,
       {_strict(_f(3), 'BIGINT')} AS block_number,
       CASE WHEN regexp_full_match({_f(4)}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}(:(\\d{{2}})?)?( UTC)?')
            THEN try_strptime(regexp_replace(regexp_replace({_f(4)}, ' UTC$', ''), ':$', ''),
                              ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS block_timestamp
FROM ({_SPLIT}) WHERE starts_with(file, 'contracts/') AND len(f) = 5 AND {_f(0)} <> 'address'
"""

READ_SCAMS_CSV_SQL = f"""
SELECT file, line_no, TRY_CAST({_f(0)} AS BIGINT) AS id, {_f(1)} AS status,
       list_filter(list_transform(f[3:], lambda x: replace(x, ' ', '')), lambda x: x <> '') AS addresses
FROM ({_SPLIT}) WHERE starts_with(file, 'scams/') AND regexp_full_match({_f(0)}, '[0-9]+')
"""

ROUTE_MIXED_RECORDS_SQL = f"""
SELECT file, line_no,
       CASE WHEN len(f) = 7 THEN 'transaction' WHEN len(f) = 9 THEN 'block'
            WHEN len(f) = 5 THEN 'contract'
            WHEN regexp_full_match({_f(0)}, '[0-9]+') AND regexp_full_match(coalesce({_f(1)}, ''), '[A-Za-z]+')
            THEN 'scam' ELSE 'unknown' END AS kind,
       f AS fields
FROM ({_SPLIT})
"""

_ENTRIES = """
WITH e AS (
  SELECT j.key AS entry_address, j.value AS v, d.fetched_at, d.doc_id
  FROM scam_registry_docs d, json_each(d.body, '$.result') j
  WHERE json_valid(d.body))
SELECT entry_address, CAST(v->>'id' AS BIGINT) AS id, v->>'name' AS name, v->>'url' AS url,
       v->>'coin' AS coin, v->>'category' AS category, v->>'subcategory' AS subcategory,
       v->>'description' AS description, from_json(v->'addresses', '["VARCHAR"]') AS addresses,
       v->>'reporter' AS reporter, v->>'ip' AS ip,
       from_json(v->'nameservers', '["VARCHAR"]') AS nameservers, v->>'status' AS status
FROM e
QUALIFY row_number() OVER (PARTITION BY entry_address ORDER BY fetched_at DESC, doc_id DESC) = 1
"""

READ_SCAMS_JSON_SQL = _ENTRIES

SCAM_REGISTRY_CSV_SQL = f"""
SELECT entry_address, id, status,
       coalesce(CAST(id AS VARCHAR), '') || ',' || coalesce(status, '')
       || coalesce(array_to_string(list_transform(addresses, lambda a: ', ' || a), ''), '') AS line
FROM ({_ENTRIES})
"""


def _loaded_sql(read_sql: str, columns: list[str]) -> str:
    """Loaded lines, and whether a field with text gave no value (NULL for columns not tested)."""
    lost = " OR ".join(f"(r.{c} IS NULL AND coalesce(s.f[{i + 1}], '') <> '')" for i, c in enumerate(columns) if c)
    return f"SELECT r.file, r.line_no, {lost} AS damaged FROM ({read_sql}) r JOIN ({_SPLIT}) s USING (file, line_no)"


LOAD_LEDGER_DUMPS_SQL = f"""
WITH loaded AS (
  {_loaded_sql(READ_TRANSACTIONS_SQL, ["block_number", "from_address", "", "value", "gas", "gas_price", "block_timestamp"])}
  UNION ALL {_loaded_sql(READ_BLOCKS_SQL, [f.name for f in tables.BLOCKS])}
  UNION ALL {_loaded_sql(READ_CONTRACTS_SQL, [f.name for f in tables.CONTRACTS])}
  UNION ALL {_loaded_sql(READ_SCAMS_CSV_SQL, ["id", "status"])}),
headers AS (SELECT * FROM (VALUES ('transactions', 'block_number'), ('blocks', 'number'), ('contracts', 'address'),
                                  ('scams', 'id')) h(kind, header)),
lines AS (SELECT s.file, coalesce(h.kind, 'unknown') AS kind, l.file IS NOT NULL AS loaded,
                 l.file IS NULL AND coalesce(s.f[1] = h.header, false) AS header, coalesce(l.damaged, false) AS damaged
          FROM ({_SPLIT}) s LEFT JOIN headers h ON starts_with(s.file, h.kind || '/')
          LEFT JOIN loaded l ON l.file = s.file AND l.line_no = s.line_no)
SELECT file, kind, COUNT(*) AS lines, COUNT(*) FILTER (WHERE loaded) AS loaded, COUNT(*) FILTER (WHERE header) AS headers,
       COUNT(*) FILTER (WHERE NOT loaded AND NOT header) AS refused, COUNT(*) FILTER (WHERE damaged) AS damaged
FROM lines GROUP BY 1, 2
"""

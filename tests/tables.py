"""Helpers for writing modified copies of the test tables."""

from pathlib import Path

import duckdb

from batchguard.sources.tables import SCHEMAS

TABLES = (*SCHEMAS, "documents", "labels", "benchmark", "orders", "part", "embeddings")

# All values are synthetic, and the malformed ones are intentional.
EDGE_CASE_SQL = r"""
UPDATE invoice_lines SET stock_code = 'HOT', invoice_date = '2023-03-12 02:30:00'
    WHERE row_id % 3 = 0;
UPDATE invoice_lines SET stock_code = NULL, description = NULL WHERE row_id % 17 = 0;
UPDATE invoice_lines SET invoice_date = NULL, quantity = 'inf' WHERE row_id % 13 = 0;
UPDATE invoice_lines SET unit_price = '-0.0'::DOUBLE, invoice_no = '1d' WHERE row_id % 19 = 0;
UPDATE invoice_lines SET unit_price = 0, invoice_no = '7' || chr(10) WHERE row_id % 23 = 0;
UPDATE invoice_lines SET description = 'a😀' || chr(10) || 'e' || chr(769), country = ''
    WHERE row_id % 29 = 0;
UPDATE invoice_lines SET invoice_date = invoice_date + INTERVAL 600 MILLISECOND
    WHERE row_id % 7 = 0;
UPDATE invoice_lines SET row_id = -row_id WHERE row_id % 101 = 0;

UPDATE incoming_lines SET description = NULL, unit_price = 'nan' WHERE delivery_id % 7 = 0;
UPDATE incoming_lines SET invoice_date = '2023-03-12 09:00:00' WHERE row_id % 11 = 0;
UPDATE incoming_lines SET invoice_date = NULL WHERE row_id % 13 = 0;
INSERT INTO incoming_lines (row_id, delivery_id) VALUES (-1, -1);
INSERT INTO incoming_lines FROM incoming_lines WHERE row_id % 4 = 0;

UPDATE power_readings SET voltage = NULL, global_intensity = '-inf' WHERE rowid BETWEEN 250 AND 498;
UPDATE power_readings SET date_text = '10/3/2024', time_text = '2:30:00' WHERE row_id % 5 = 0;
UPDATE power_readings SET time_text = '23:59:60' WHERE row_id % 31 = 0;
UPDATE power_readings SET date_text = '30/2/2024', meter_id = NULL WHERE row_id % 37 = 0;

UPDATE compressor_readings SET reading_time = '2024-03-10 02:30:00' WHERE row_id % 3 = 0;
UPDATE compressor_readings SET reading_time = NULL, tp2 = 'nan' WHERE row_id % 11 = 0;
UPDATE compressor_readings SET unit_id = NULL WHERE row_id % 7 = 0;
UPDATE compressor_readings SET oil_level = NULL WHERE rowid = 1500;

INSERT INTO csv_lines VALUES
    ('retail é+%41 (1).csv', 1, 'retail', 'header'),
    ('retail é+%41 (1).csv', 2, 'retail', '"12","","a ""b"", c\",1e999,2024-02-30 10:00:00,.5,,  '),
    ('retail é+%41 (1).csv', 5, 'retail', chr(9)),
    ('retail é+%41 (1).csv', 9000000000, 'retail', '#1,,,,2024-03-10 02:30:00'),
    ('_b.csv', 2, 'retail', '1'),
    ('.c.csv', 2, 'household', ',,2'),
    ('d/part-1.csv', 2, 'retail', '3'),
    ('d/part-2.csv', 2, 'retail', '4'),
    ('../' || repeat('long:', 60), 2, 'compressor', ',,5'),
    ('headless.csv', 2, 'household', ',,,,,,,,'),
    ('headless.csv', 3, 'household', ' 1/2/2024,0:05:00, 1 ,0x10,1f,Infinity,1_0,-0,5.');

INSERT INTO run_logs VALUES
    ('results_007_100.csv', 2, NULL, NULL, NULL, NULL, NULL, NULL),
    ('results_007_100.csv', 9, 2, 0.5, 'inf', '-inf', 'nan', -3),
    ('results_a b=é+%41_1000.csv', 2, 1, 1, 1e-300, 0.1, 0, 0),
    ('rerun/results_a b=é+%41_1000.csv', 2, 0, 'nan', 1, 2, 3, 4),
    ('results_a/../b:c_10.csv', 2, 1, 1, 1, 1, 1, 1),
    ('escaped/results_x_10.csv', 2, 1, 1, 1, 1, 1, 1),
    ('results__100.csv', 2, 1, 1, 1, 1, 1, 1),
    ('results_huge_1234567890.csv', 2, 1, 1, 1, 1, 1, 1);

UPDATE documents SET text = NULL WHERE doc_id % 20 = 0;
UPDATE documents SET text = 'ab' WHERE doc_id % 21 = 1;
UPDATE orders SET o_totalprice = 'nan', o_orderstatus = NULL WHERE o_orderkey % 3 = 0;
UPDATE embeddings SET embedding = NULL, label = NULL WHERE vec_id % 5 = 0;
"""


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables in pseudorandom row order, adding edge cases, hot keys and duplicate rows."""
    return copy_tables(
        source_dir, output_dir, "FROM {0} ORDER BY hash(rowid)", EDGE_CASE_SQL
    )


def copy_tables(
    source_dir: str, output_dir: Path, query: str, setup_sql: str = ""
) -> str:
    """Run ``setup_sql`` on a copy of the tables, then write the result of ``query`` for each."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create(name)
        connection.execute(setup_sql)
        for name in TABLES:
            connection.sql(query.format(name)).write_parquet(
                str(output_dir / f"{name}.parquet")
            )
    return str(output_dir)

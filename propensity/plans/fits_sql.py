"""DuckDB reference query for the class weights job."""

CLASS_WEIGHTS = """
SELECT row_id, response_application AS label,
       2 * (count(*) OVER () - count(*) OVER (PARTITION BY label)) / count(*) OVER () AS weight
FROM model_dev
"""

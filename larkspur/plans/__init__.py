"""Plans of the warehouse: silver cleansing, the gold star schema, reports,
data-quality checks and the load pipelines."""

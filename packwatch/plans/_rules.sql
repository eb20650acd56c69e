-- Model rules keyed by the trimmed model code.
SELECT trim(declare_type) AS model, chemistry, capacity_ah, resistance_bands, soc_bands, voltage_bands
FROM model_rules

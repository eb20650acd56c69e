-- Breaks between current-step pairs per vehicle-day and subsystem.
SELECT vin, day, subsystem, max(segment) AS breaks, count(*) AS pairs, max(segment) >= 100 AS active
FROM {{current_step_pairs}} p GROUP BY vin, day, subsystem

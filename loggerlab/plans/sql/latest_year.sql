-- The most recent season of the inventory.
SELECT max(year) AS year FROM deployments

-- Every inventory row, as exported.
SELECT * FROM deployments

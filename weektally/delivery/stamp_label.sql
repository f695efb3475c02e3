WITH named AS (
    SELECT *,
           'Appliveconnections-' || strftime(run_at, '%d-%m-%Y-%H-%M-%S') || '.csv' AS export_name
    FROM export_runs
)
SELECT run_id, export_name,
       EXISTS (
           SELECT 1 FROM named later
           WHERE later.export_name = run.export_name AND later.out_dir = run.out_dir
             AND (later.run_at, later.run_id) > (run.run_at, run.run_id)
       ) AS overwritten
FROM named run

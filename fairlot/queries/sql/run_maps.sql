SELECT *, map_from_entries([entry FOR entry IN params IF entry.param IS NOT NULL]) AS settings,
       map_from_entries([entry FOR entry IN metrics IF isfinite(entry.score)]) AS scores
FROM training_runs

-- uses: stage_encounters
SELECT *, 'all' AS build FROM stage_encounters

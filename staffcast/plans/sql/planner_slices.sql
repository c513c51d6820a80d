-- uses: planner_long
-- Extractable slices: accounts of account planners, Staffing Requirement (ACTUAL) prefixes elsewhere.
SELECT DISTINCT file, slice FROM (
  SELECT file,
    CASE WHEN starts_with(lower(file), 'csa') THEN
           CASE WHEN regexp_matches(label, '^Combined (.+) Volume \(ACTUAL\)$')
                THEN regexp_extract(label, '^Combined (.+) Volume \(ACTUAL\)$', 1) END
         WHEN contains(label, 'Staffing Requirement (ACTUAL)')
              AND trim(split_part(label, 'Staffing Requirement (ACTUAL)', 1)) <> ''
           THEN trim(split_part(label, 'Staffing Requirement (ACTUAL)', 1)) END AS slice
  FROM planner_long
) WHERE slice IS NOT NULL

SELECT 'readings' AS section, count(*) AS rows FROM readings
UNION ALL SELECT 'describe_shape', 4::BIGINT
UNION ALL SELECT 'correlation_matrix', 16::BIGINT
UNION ALL SELECT 'group_stats_region', (count(DISTINCT region) * 4)::BIGINT FROM readings WHERE region IS NOT NULL
UNION ALL SELECT 'group_stats_saison', (count(DISTINCT saison) * 4)::BIGINT FROM readings WHERE saison IS NOT NULL
UNION ALL SELECT 'test_results', 5::BIGINT

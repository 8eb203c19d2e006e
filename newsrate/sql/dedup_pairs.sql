SELECT pair_id,
       row_number() OVER (PARTITION BY instruction || substring(output, 1, 200) ORDER BY document_id, pair_pos) > 1 AS duplicate
FROM instruction_pairs

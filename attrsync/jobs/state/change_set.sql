-- uses: attribute_snapshot, untagged_state
SELECT * FROM attribute_snapshot EXCEPT SELECT * FROM untagged_state

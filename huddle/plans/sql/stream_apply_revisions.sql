-- uses: merge_play_revisions
-- The stored plays after the whole corrections feed has streamed in.
SELECT * FROM merge_play_revisions

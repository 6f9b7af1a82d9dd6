-- One label per reading from its latest review.
SELECT reading_id,
       first(exposed ORDER BY reviewed_at DESC, reviewer ASC, exposed DESC NULLS LAST) AS exposed,
       count(*) AS n_reviews,
       coalesce(bool_or(exposed) AND bool_or(NOT exposed), false) AS disagree
FROM exposure_labels
GROUP BY reading_id

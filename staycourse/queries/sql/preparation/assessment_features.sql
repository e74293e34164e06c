WITH early AS (
    SELECT * FROM cleaned_assessments WHERE date_due <= 30 AND assessment_type IS DISTINCT FROM 'Exam'
)
SELECT r.code_module, r.code_presentation, r.id_student,
       count(early.id_assessment) AS n_due_by_30,
       count(DISTINCT s.id_assessment) AS n_submitted_by_30,
       coalesce(sum(is_banked), 0)::BIGINT AS n_banked_by_30,
       n_submitted_by_30 / nullif(n_due_by_30, 0) AS submit_rate_by_30,
       avg(score) AS mean_score_by_30
FROM cleaned_student_registration r
LEFT JOIN early USING (code_module, code_presentation)
LEFT JOIN (SELECT * FROM cleaned_student_assessment WHERE date_submitted <= 30) s
    ON s.id_assessment = early.id_assessment AND s.id_student = r.id_student
GROUP BY 1, 2, 3

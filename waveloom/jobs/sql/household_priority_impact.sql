-- Households whose kept line depends on whether the cover-sheet or the financial respondent has priority.
-- uses: tenure_lines
SELECT wave, hhid, usual.record_id AS default_record_id, financial.record_id AS financial_record_id,
       usual.own_or_rent_home AS default_answer, financial.own_or_rent_home AS financial_answer,
       default_answer IS DISTINCT FROM financial_answer AS answer_differs
FROM tenure_lines AS usual JOIN tenure_lines AS financial USING (wave, hhid)
WHERE usual.default_rank = 1 AND financial.financial_rank = 1 AND usual.record_id <> financial.record_id

-- uses: mapped_wards, match_wards
SELECT * FROM mapped_wards ANTI JOIN match_wards USING (ward_id)

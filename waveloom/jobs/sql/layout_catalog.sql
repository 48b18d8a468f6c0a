-- Every field of every valid layout, with its position, type and label. Invalid layouts are named in warnings.
-- uses: layout_fields
SELECT file_path, field_no, field_name, if(is_text, 'string', 'double') AS field_type, start_pos, end_pos, label
FROM layout_fields

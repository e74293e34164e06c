SELECT * FROM window_figures(student_vle)

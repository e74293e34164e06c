from staycourse.cli import main

raise SystemExit(main())

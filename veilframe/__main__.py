from veilframe.cli import main

raise SystemExit(main())
